-- Whether each cohort keeps each checkup column, and if not, why.
-- uses: checkup_cells, checkup_columns
SELECT cohort, column_name, n_rows, n_null,
       CASE WHEN column_name IN ('row_id', 'patient_id', 'yr') THEN 'kept'
            WHEN sum((2 * n_null >= n_rows)::INT) OVER (PARTITION BY column_name) = 2
                THEN 'sparse_both'
            WHEN 10 * n_null > 3 * n_rows THEN 'sparse'
            WHEN cohort = 'pre' AND n_unanswered = n_rows THEN 'only_nd'
            WHEN stretches && ['visit', 'closing'] THEN 'unused'
            WHEN cohort = 'post' AND (column_name = 'filled_on' OR stretches && ['extras'])
                THEN 'unused'
            ELSE 'kept' END AS decision
FROM (SELECT cohort, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
             count(*) FILTER (cell = 'ND') AS n_unanswered
      FROM checkup_cells GROUP BY ALL)
JOIN checkup_columns USING (column_name)
