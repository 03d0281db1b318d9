-- The cells that the rules on rows look at, with the first cleaning step that each fails.
-- uses: checkup_cells, checkup_column_decisions, checkup_columns, checkup_limits
WITH numbers AS (
    SELECT *, TRY_CAST(cell AS DOUBLE) AS raw,
           if(cohort = 'post' AND column_name IN ('cigarettes', 'smoking_years'), trunc(raw), raw)
               AS judged
    FROM checkup_cells
)
SELECT cohort, checkup_id, patient, column_name, decision, stretches, cell,
       if(column_name = 'spo2', trunc(judged), judged) AS x,
       CASE WHEN cell IS NULL THEN 2
            WHEN judged > upper_limit THEN 3
            WHEN cohort = 'pre' AND column_name = 'care_setting' AND cell = 'Sin dato' THEN 4
       END AS failed_step
FROM numbers
JOIN checkup_column_decisions USING (cohort, column_name)
JOIN checkup_columns USING (column_name)
LEFT JOIN checkup_limits USING (cohort, column_name)
WHERE decision = 'kept'
   OR cohort = 'post' AND decision = 'unused'
      AND (column_name = 'filled_on' OR stretches && ['visit'])
