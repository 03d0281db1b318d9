-- The limits that each checkup of a cohort breaks.
-- uses: checkup_cells, checkup_limits
SELECT checkup_id AS row_id, cohort, patient AS patient_id,
       (count(*) FILTER (is_broken))::INT AS n_broken,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_broken), '')
           AS broken_columns
FROM (
    SELECT *, TRY_CAST(cell AS DOUBLE) AS x,
           if(column_name IN ('cigarettes', 'smoking_years'), trunc(x), x) > upper_limit AS is_broken
    FROM checkup_cells LEFT JOIN checkup_limits USING (cohort, column_name)
)
GROUP BY ALL
