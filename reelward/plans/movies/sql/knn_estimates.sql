-- The four neighbour models' estimates of each held-out rating, under each setting in use.
-- uses: rating_norms, held_out_partners
WITH settings AS (
    SELECT * FROM (VALUES (5, true, 'msd', 1), (5, true, 'msd', 5), (5, false, 'cosine', 5))
        t(n_folds, user_based, measure, min_support)
    UNION ALL
    SELECT 2, * FROM (VALUES (true), (false)) u(side), (VALUES ('msd'), ('cosine')) m(measure),
                     (VALUES (5), (6), (7), (10)) s(min_support)
), neighbors AS (
    SELECT *, if(measure = 'msd', msd, cosine) AS w
    FROM held_out_partners JOIN settings USING (n_folds, user_based)
    WHERE n_shared >= min_support
    QUALIFY row_number() OVER (PARTITION BY split, measure, min_support, entity, context
                               ORDER BY round(w, 9) DESC, other) <= 40
), heard AS (
    SELECT split, measure, min_support, entity, context, count(*) AS n,
           sum(w * rating) / sum(w) AS plain,
           sum(w * (rating - entity_mean)) / sum(w) AS centered,
           sum(w * (rating - entity_mean) / entity_sd) / sum(w) AS standardized,
           sum(w * (rating - baseline)) / sum(w) AS residual
    FROM neighbors GROUP BY ALL
), estimates AS (
    SELECT n_folds, fold, user_based, measure, min_support, entity, context, rating,
           coalesce(n, 0)::INT AS n_neighbors,
           unnest(['knn_basic', 'knn_means', 'knn_zscore', 'knn_baseline']) AS model,
           unnest([coalesce(plain, overall_mean),
                   if(is_cold, overall_mean, entity_mean + coalesce(centered, 0)),
                   if(is_cold, overall_mean, entity_mean + entity_sd * coalesce(standardized, 0)),
                   baseline + coalesce(residual, 0)]) AS x
    FROM rating_norms
    JOIN settings USING (n_folds, user_based)
    LEFT JOIN heard USING (split, measure, min_support, entity, context)
    WHERE is_test
)
SELECT * EXCLUDE (x), CASE WHEN x < 0.5 THEN 0.5 WHEN x > 5 THEN 5 ELSE x END AS estimate
FROM estimates
