-- Every cell of the cohorts' checkups as text, NaN being null.
-- uses: cohort_years
SELECT cohort, checkup_id, patient, column_name,
       CASE WHEN column_type <> 'DOUBLE' OR NOT isnan(TRY_CAST(cell AS DOUBLE)) THEN cell END AS cell
FROM (SELECT yr AS record_yr, row_id AS checkup_id, patient_id AS patient, COLUMNS(*)::VARCHAR
      FROM checkups)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_yr, checkup_id, patient)))
JOIN cohort_years ON yr = record_yr
JOIN (SELECT column_name, column_type FROM (DESCRIBE checkups)) USING (column_name)
