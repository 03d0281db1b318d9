-- The cleaned checkups of 2017 and 2018.
-- uses: clean_checkups
SELECT * EXCLUDE (cohort, cigarettes, smoking_years) FROM clean_checkups WHERE cohort = 'pre'
