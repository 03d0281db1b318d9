-- Each patient's last discharge on file and number of stays, per cohort.
-- uses: clean_discharges
SELECT *, count(*) OVER patient AS stays
FROM clean_discharges
WHERE patient_id IS NOT NULL
WINDOW patient AS (PARTITION BY cohort, patient_id)
QUALIFY row_id = max(row_id) OVER patient
