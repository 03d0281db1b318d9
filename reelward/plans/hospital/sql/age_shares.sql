-- The 15 commonest ages after the pandemic.
-- uses: cohort_shares
SELECT rank_no, number AS age, n_pre, n_post, pre_pct, post_pct
FROM cohort_shares WHERE trait = 'age' AND rank_no <= 15
