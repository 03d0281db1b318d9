-- One row per cohort and patient with both a discharge and a cleaned checkup.
-- uses: last_discharges, clean_members_pre, clean_members_post, clean_checkups, valid_date_texts
WITH last_members AS (
    SELECT * FROM (
        SELECT 'pre' AS cohort, row_id, patient_id, age, sex, life_stage, NULL AS town
        FROM clean_members_pre
        UNION ALL
        SELECT 'post', row_id, patient_id, trunc(age)::INT, sex, life_stage, town
        FROM clean_members_post
    )
    QUALIFY row_id = max(row_id) OVER (PARTITION BY cohort, patient_id)
), last_checkups AS (
    SELECT * FROM clean_checkups QUALIFY row_id = max(row_id) OVER (PARTITION BY cohort, patient_id)
)
SELECT cohort, patient_id, stays, d.row_id AS discharge_row_id, m.row_id AS member_row_id,
       c.row_id AS checkup_row_id, d.yr, month_name, diagnosis, specialty, discharge_type,
       admitted.parsed AS admitted_on, discharged.parsed AS discharged_on, age, sex, life_stage,
       town, functional_class
FROM last_discharges d
JOIN last_checkups c USING (cohort, patient_id)
LEFT JOIN last_members m USING (cohort, patient_id)
LEFT JOIN valid_date_texts admitted ON admitted.date_text = admitted_at
LEFT JOIN valid_date_texts discharged ON discharged.date_text = discharged_at
