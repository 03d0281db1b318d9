-- The held-out fifth, estimated from the user's ratings of similar movies.
-- uses: knn_estimates
SELECT context AS user_id, entity AS movie_id, rating, estimate, n_neighbors
FROM knn_estimates
WHERE model = 'knn_means' AND n_folds = 5 AND fold = 0 AND NOT user_based
