-- The 10 leading functional classes after the pandemic.
-- uses: cohort_shares
SELECT rank_no, label AS functional_class, nullif(n_pre, 0) AS n_pre, n_post
FROM cohort_shares WHERE trait = 'functional_class' AND rank_no <= 10
