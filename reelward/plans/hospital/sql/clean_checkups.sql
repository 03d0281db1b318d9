-- The main columns of both cohorts' cleaned checkups.
-- uses: clean_cells
SELECT cohort, checkup_id AS row_id, patient AS patient_id, number['yr']::INT AS yr,
       number['weight'] AS weight, number['spo2']::INT AS spo2, number['glucose'] AS glucose,
       number['gfr2'] AS gfr2, number['cigarettes']::INT AS cigarettes,
       number['smoking_years']::INT AS smoking_years,
       answer['functional_class'] AS functional_class, answer['care_setting'] AS care_setting,
       answer['copd_grade'] AS copd_grade, answer['cardio_risk'] AS cardio_risk, n_columns
FROM (SELECT cohort, checkup_id, patient, count(*)::INT AS n_columns,
             map_from_entries(list((column_name, x))) AS number,
             map_from_entries(list((column_name, cell))) AS answer
      FROM clean_cells GROUP BY ALL)
