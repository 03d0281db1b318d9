-- Mean, quartiles, whiskers and outliers of each raw measure.
-- uses: checkup_cells, checkup_columns
WITH measurements AS (
    SELECT cohort, column_name AS measure, TRY_CAST(cell AS DOUBLE) AS x
    FROM checkup_cells JOIN checkup_columns USING (column_name)
    WHERE stretches && ['measures'] AND cell IS NOT NULL
), boxes AS (
    SELECT cohort, measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3
    FROM measurements GROUP BY ALL
)
SELECT cohort, measure, count(*) AS n_values, avg(x) AS mean_value, q1, q2, q3,
       min(x) FILTER (inside) AS low_whisker, max(x) FILTER (inside) AS high_whisker,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
      FROM measurements JOIN boxes USING (cohort, measure))
GROUP BY ALL
