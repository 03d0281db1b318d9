-- How many raw checkups and patients exceed each limit.
-- uses: checkup_limits, checkup_cells
SELECT cohort, column_name, upper_limit, count(x) AS n_values,
       count(*) FILTER (x > upper_limit) AS n_over,
       count(DISTINCT patient) FILTER (x > upper_limit) AS n_patients_over, max(x) AS max_value
FROM checkup_limits
LEFT JOIN (SELECT *, TRY_CAST(cell AS DOUBLE) AS x FROM checkup_cells) USING (cohort, column_name)
GROUP BY ALL
