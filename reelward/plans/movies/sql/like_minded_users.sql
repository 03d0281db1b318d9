-- Each user's 40 most similar users among those with at least 5 movies in common.
-- uses: shared_ratings
SELECT entity AS user_id, other AS neighbor_id,
       row_number() OVER (PARTITION BY entity ORDER BY round(msd, 9) DESC, other)::INT AS rank_no,
       n_shared, msd AS msd_sim
FROM shared_ratings
WHERE n_folds = 1 AND user_based AND n_shared >= 5
QUALIFY rank_no <= 40
