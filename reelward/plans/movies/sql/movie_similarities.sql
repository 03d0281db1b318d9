-- Every pair of movies with at least 5 raters in common.
-- uses: shared_ratings
SELECT entity AS movie_a, other AS movie_b, n_shared, msd AS msd_sim, cosine AS cosine_sim,
       mean_diff
FROM shared_ratings
WHERE n_folds = 1 AND NOT user_based AND entity < other AND n_shared >= 5
