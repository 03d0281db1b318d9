-- Patients per cohort, per sex and per stage of life within sex.
-- uses: patient_table
SELECT cohort, (2 - grouping(sex) - grouping(life_stage))::INT AS depth, sex, life_stage,
       count(*) AS n_patients
FROM patient_table
WHERE sex IS NOT NULL AND life_stage IS NOT NULL
GROUP BY cohort, ROLLUP (sex, life_stage)
