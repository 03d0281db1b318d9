-- The cleaned checkups of 2021 and 2022.
-- uses: clean_checkups
SELECT * EXCLUDE (cohort, gfr2, care_setting) FROM clean_checkups WHERE cohort = 'post'
