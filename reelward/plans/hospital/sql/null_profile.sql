-- The nulls of every hospital column, per cohort.
-- uses: source_cells, cohort_years
SELECT table_name, cohort, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       round_even(10000 * n_null / n_rows, 0) / 100 AS null_pct
FROM source_cells JOIN cohort_years ON yr = record_yr
GROUP BY table_name, cohort, column_name
