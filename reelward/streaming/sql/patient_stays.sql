-- Each patient's number of stays and last discharge, per cohort.
-- uses: last_discharges
SELECT cohort, patient_id, stays, row_id AS last_row_id, diagnosis, discharge_type, death_code
FROM last_discharges
