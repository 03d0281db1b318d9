-- The 15 leading specialties after the pandemic.
-- uses: cohort_shares
SELECT rank_no, label AS specialty, n_pre, n_post, pre_pct, post_pct
FROM cohort_shares WHERE trait = 'specialty' AND rank_no <= 15
