-- The years of each cohort.
SELECT * FROM (VALUES ('pre', 2017), ('pre', 2018), ('post', 2021), ('post', 2022)) t(cohort, yr)
