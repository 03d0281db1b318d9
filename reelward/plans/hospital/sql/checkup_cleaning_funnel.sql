-- The checkups and patients left after each cleaning step.
-- uses: checked_cells, cohort_years
WITH fates AS (
    SELECT cohort, checkup_id, patient, coalesce(min(failed_step), 5) AS failed_step
    FROM checked_cells GROUP BY ALL
), steps AS (
    SELECT s.cohort, step_no, count(checkup_id) AS n_rows, count(DISTINCT patient) AS n_patients
    FROM (SELECT DISTINCT cohort, unnest([1, 2, 3, 4]) AS step_no FROM cohort_years) s
    LEFT JOIN fates f ON f.cohort = s.cohort AND failed_step > step_no
    GROUP BY ALL
)
SELECT *, coalesce(lag(n_rows) OVER (PARTITION BY cohort ORDER BY step_no) - n_rows, 0) AS n_removed
FROM steps
