-- Count, mean, spread and range of the training ratings per user, per movie and overall.
-- uses: training_ratings
SELECT side, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_pop(rating) AS sd_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM (SELECT unnest(['user', 'movie', 'all']) AS side, unnest([user_id, movie_id, 0]) AS entity_id,
             rating
      FROM training_ratings)
GROUP BY ALL
