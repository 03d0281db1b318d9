-- Every pair of users with at least 5 movies in common.
-- uses: shared_ratings
SELECT entity AS user_a, other AS user_b, n_shared, msd AS msd_sim, cosine AS cosine_sim
FROM shared_ratings
WHERE n_folds = 1 AND user_based AND entity < other AND n_shared >= 5
