-- Each cohort's 10 commonest known ends of a stay.
-- uses: patient_table
SELECT cohort,
       row_number() OVER (PARTITION BY cohort
                          ORDER BY count(*) DESC, discharge_type)::INT AS rank_no,
       discharge_type, count(*) AS n_patients
FROM patient_table
WHERE discharge_type <> 'Sin información'
GROUP BY cohort, discharge_type
QUALIFY rank_no <= 10
