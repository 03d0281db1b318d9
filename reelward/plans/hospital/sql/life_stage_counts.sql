-- Each cohort's 15 largest stages of life.
-- uses: patient_table
SELECT cohort,
       row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, life_stage)::INT AS rank_no,
       life_stage, count(*) AS n_patients
FROM patient_table
WHERE life_stage IS NOT NULL
GROUP BY cohort, life_stage
QUALIFY rank_no <= 15
