-- Each distinct rating row with its number of copies.
-- uses: dated_ratings
SELECT user_id, movie_id, rating, rated_at, count(*) AS n_copies
FROM dated_ratings
GROUP BY ALL
