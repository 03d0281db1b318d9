-- The 10 commonest lengths of stay after the pandemic.
-- uses: cohort_shares
SELECT rank_no, number AS stay_days, number || ' days' AS stay_label, n_pre, n_post, pre_pct,
       post_pct
FROM cohort_shares WHERE trait = 'stay_days' AND rank_no <= 10
