-- Per user and genre, the share of their seen listed movies that bear it.
-- uses: viewings, movie_genres
SELECT user_id, genre, count(*) AS n_movies, n_seen, count(*) / n_seen AS weight
FROM (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n_seen
      FROM viewings JOIN movies USING (movie_id))
JOIN movie_genres USING (movie_id)
GROUP BY user_id, genre, n_seen
