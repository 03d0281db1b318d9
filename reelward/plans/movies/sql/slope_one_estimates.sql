-- Slope One's estimate of each rating, from the other four of five folds.
-- uses: rating_norms, held_out_partners
SELECT fold, context AS user_id, entity AS movie_id, rating,
       if(is_cold, overall_mean, least(greatest(context_mean + coalesce(slope, 0), 0.5), 5))
           AS estimate,
       coalesce(n, 0) AS n_movies
FROM rating_norms
LEFT JOIN (SELECT split, entity, context, avg(mean_diff) AS slope, count(*) AS n
           FROM held_out_partners GROUP BY ALL) USING (split, entity, context)
WHERE is_test AND n_folds = 5 AND NOT user_based
