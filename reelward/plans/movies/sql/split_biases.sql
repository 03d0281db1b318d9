-- Per user-based split, the biases after ten passes. Odd steps set movies, even steps set users.
-- uses: rating_splits
WITH RECURSIVE residuals AS (
    SELECT split, n_folds, entity, context, rating - avg(rating) OVER (PARTITION BY split) AS x
    FROM rating_splits WHERE user_based AND NOT is_test
), edges AS MATERIALIZED (
    SELECT split, n_folds, 'user' AS source_side, entity AS source_id, 'movie' AS side,
           context AS id, 10 AS damping, x FROM residuals
    UNION ALL
    SELECT split, n_folds, 'movie', context, 'user', entity, 15, x FROM residuals
), steps AS (
    SELECT DISTINCT 0 AS step, split, n_folds, 'user' AS side, entity AS id,
           0::BIGINT AS n_ratings, 0::DOUBLE AS bias
    FROM residuals
    UNION ALL
    SELECT s.step + 1, e.split, e.n_folds, e.side, e.id, count(*),
           sum(e.x - s.bias) / (max(e.damping) + count(*))
    FROM steps s JOIN edges e ON e.split = s.split AND e.source_side = s.side AND e.source_id = s.id
    WHERE s.step < 20
    GROUP BY s.step, e.split, e.n_folds, e.side, e.id
)
SELECT * FROM steps WHERE step >= 19
