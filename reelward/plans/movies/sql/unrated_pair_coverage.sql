-- Per user, the numbers of rated, unrated and predictable movies.
-- uses: training_ratings, unrated_estimates
SELECT user_id, n_rated, count(movie_id) AS n_unrated,
       count(*) FILTER (has_neighbor) AS n_predictable,
       (SELECT avg(rating) FROM training_ratings) AS placeholder
FROM (SELECT user_id, count(*) AS n_rated FROM training_ratings GROUP BY user_id)
LEFT JOIN unrated_estimates USING (user_id)
GROUP BY user_id, n_rated
