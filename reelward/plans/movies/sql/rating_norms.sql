-- Every rating of every split, with what the split's training ratings say about its two sides.
-- uses: rating_splits, split_biases
WITH described AS (
    SELECT *, avg(trained) OVER whole AS overall_mean, avg(trained) OVER own AS entity_mean,
           avg(trained) OVER (PARTITION BY split, context) AS context_mean,
           coalesce(nullif(stddev_pop(trained) OVER own, 0),
                    nullif(stddev_pop(trained) OVER whole, 0), 1) AS entity_sd
    FROM (SELECT *, CASE WHEN NOT is_test THEN rating END AS trained FROM rating_splits)
    WINDOW whole AS (PARTITION BY split), own AS (PARTITION BY split, entity)
)
SELECT d.*, entity_mean IS NULL OR context_mean IS NULL AS is_cold,
       overall_mean + coalesce(u.bias, 0) + coalesce(m.bias, 0) AS baseline
FROM described d
LEFT JOIN split_biases u ON u.split = d.split AND u.side = 'user' AND u.id = d.entity
LEFT JOIN split_biases m ON m.split = d.split AND m.side = 'movie' AND m.id = d.context
