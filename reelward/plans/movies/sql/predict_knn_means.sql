-- The held-out fifth, estimated from similar users' mean-centred ratings.
-- uses: knn_estimates
SELECT entity AS user_id, context AS movie_id, rating, estimate, n_neighbors
FROM knn_estimates
WHERE model = 'knn_means' AND n_folds = 5 AND fold = 0 AND user_based AND min_support = 5
