-- Views and mean valid rating per UTC day and genre.
-- uses: dated_ratings, movie_genres
SELECT view_time::DATE AS view_day, genre, count(*) AS n_views,
       avg(rating) FILTER (rating BETWEEN 0.5 AND 5) AS mean_rating
FROM dated_ratings JOIN movie_genres USING (movie_id)
WHERE view_time IS NOT NULL
GROUP BY ALL
