-- The held-out fifth, estimated from mean differences between movies.
-- uses: slope_one_estimates
SELECT * EXCLUDE (fold) FROM slope_one_estimates WHERE fold = 0
