-- The cohorts' discharges without administrative columns, survivors marked.
-- uses: cohort_years
SELECT row_id, cohort, patient_id, yr, month_name, id_type, admission_no, birth_date, admitted_at,
       discharged_at, medical_release, discharge_type, diagnosis_code, diagnosis, specialty,
       doctor_specialty, transfusion, antibiotic, coalesce(death_code, 'No muere') AS death_code,
       death_cause
FROM discharges JOIN cohort_years USING (yr)
