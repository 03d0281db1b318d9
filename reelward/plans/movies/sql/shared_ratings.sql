-- Per split, the measures of every ordered pair of entities with a training context in common.
-- uses: rating_splits
SELECT a.split, a.n_folds, a.user_based, a.entity, b.entity AS other, count(*) AS n_shared,
       1 / (1 + avg((a.rating - b.rating) * (a.rating - b.rating))) AS msd,
       sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating))
           AS cosine,
       avg(a.rating - b.rating) AS mean_diff
FROM rating_splits a JOIN rating_splits b USING (split, context)
WHERE NOT a.is_test AND NOT b.is_test AND a.entity <> b.entity
GROUP BY ALL
