-- The 10 leading diagnoses after the pandemic.
-- uses: cohort_shares
SELECT rank_no, label AS diagnosis, n_pre, n_post, pre_pct, post_pct
FROM cohort_shares WHERE trait = 'diagnosis' AND rank_no <= 10
