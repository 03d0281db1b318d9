-- The number of rows in each result of the hospital study.
-- uses: clean_checkups_pre, clean_checkups_post, diagnosis_shares, specialty_shares, age_shares
-- uses: stay_length_shares, functional_class_counts, life_stage_counts, discharge_type_counts
-- uses: sex_life_stage_rollup, patient_histograms, patient_correlations, feature_matrix_post
-- uses: select_k_best
SELECT 'clean_checkups_pre' AS output_name, count(*) AS n_rows FROM clean_checkups_pre
UNION ALL SELECT 'clean_checkups_post', count(*) FROM clean_checkups_post
UNION ALL SELECT 'clean_members_pre', count(*) FROM clean_members_pre
UNION ALL SELECT 'clean_members_post', count(*) FROM clean_members_post
UNION ALL SELECT 'clean_discharges', count(*) FROM clean_discharges
UNION ALL SELECT 'patient_table', count(*) FROM patient_table
UNION ALL SELECT 'diagnosis_shares', count(*) FROM diagnosis_shares
UNION ALL SELECT 'specialty_shares', count(*) FROM specialty_shares
UNION ALL SELECT 'age_shares', count(*) FROM age_shares
UNION ALL SELECT 'stay_length_shares', count(*) FROM stay_length_shares
UNION ALL SELECT 'functional_class_counts', count(*) FROM functional_class_counts
UNION ALL SELECT 'life_stage_counts', count(*) FROM life_stage_counts
UNION ALL SELECT 'discharge_type_counts', count(*) FROM discharge_type_counts
UNION ALL SELECT 'sex_life_stage_rollup', count(*) FROM sex_life_stage_rollup
UNION ALL SELECT 'patient_histograms', count(*) FROM patient_histograms
UNION ALL SELECT 'patient_correlations', count(*) FROM patient_correlations
UNION ALL SELECT 'feature_matrix_pre', count(*) FROM feature_matrix_pre
UNION ALL SELECT 'feature_matrix_post', count(*) FROM feature_matrix_post
UNION ALL SELECT 'select_k_best', count(*) FROM select_k_best
