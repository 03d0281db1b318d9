-- The chosen model's estimate for every pair of a user and a movie without a training rating.
-- uses: training_ratings, shared_ratings
WITH users AS (
    SELECT user_id, avg(rating) AS mean FROM training_ratings GROUP BY user_id
), neighbors AS (
    SELECT p.entity AS user_id, r.movie_id, p.msd, r.rating - u.mean AS deviation
    FROM shared_ratings p
    JOIN training_ratings r ON r.user_id = p.other
    JOIN users u ON u.user_id = p.other
    WHERE n_folds = 1 AND user_based AND n_shared >= 5
    QUALIFY row_number() OVER (PARTITION BY p.entity, r.movie_id
                               ORDER BY round(p.msd, 9) DESC, p.other) <= 40
)
SELECT user_id, movie_id, least(greatest(mean + coalesce(pull, 0), 0.5), 5) AS estimate,
       pull IS NOT NULL AS has_neighbor
FROM (SELECT * FROM users, (SELECT DISTINCT movie_id FROM training_ratings))
ANTI JOIN training_ratings USING (user_id, movie_id)
LEFT JOIN (SELECT user_id, movie_id, sum(msd * deviation) / sum(msd) AS pull
           FROM neighbors GROUP BY ALL) USING (user_id, movie_id)
