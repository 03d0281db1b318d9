-- The features of the patients after the pandemic.
-- uses: patient_features
SELECT * EXCLUDE (cohort) FROM patient_features WHERE cohort = 'post'
