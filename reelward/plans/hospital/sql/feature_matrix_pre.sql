-- The features of the patients before the pandemic.
-- uses: patient_features
SELECT * EXCLUDE (cohort) FROM patient_features WHERE cohort = 'pre'
