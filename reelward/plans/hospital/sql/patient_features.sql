-- Both cohorts' features, leaving out the flags that are 0.
-- uses: patient_table, clean_cells, clean_discharges
WITH aged AS (
    SELECT p.*, transfusion, antibiotic
    FROM patient_table p JOIN clean_discharges d ON d.row_id = discharge_row_id
    WHERE age IS NOT NULL
), answers AS (
    SELECT aged.*, column_name, stretches, cell, x
    FROM aged JOIN clean_cells ON checkup_id = checkup_row_id
), numbers AS (
    SELECT cohort, patient_id, column_name AS feature, x, stays FROM answers
    WHERE stretches && ['core'] OR cohort = 'post' AND column_name IN ('cigarettes', 'smoking_years')
    UNION ALL
    SELECT cohort, patient_id, 'age', age, stays FROM aged
), categories AS (
    SELECT cohort, patient_id, column_name, cell, stays FROM answers
    WHERE stretches && ['answers', if(cohort = 'pre', 'old', 'new')]
    UNION ALL
    SELECT cohort, patient_id, column_name, cell, stays
    FROM aged UNPIVOT (cell FOR column_name IN (month_name, discharge_type, transfusion, antibiotic,
                                                diagnosis, specialty, sex, life_stage, town))
)
SELECT cohort, patient_id, feature,
       coalesce((x - min(x) OVER alike) / nullif(max(x) OVER alike - min(x) OVER alike, 0), 0) AS x,
       stays
FROM numbers WINDOW alike AS (PARTITION BY cohort, feature)
UNION ALL SELECT cohort, patient_id, 'yr', yr, stays FROM aged
UNION ALL SELECT cohort, patient_id, column_name || '=' || cell, 1, stays FROM categories
