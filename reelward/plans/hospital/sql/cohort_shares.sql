-- For each compared trait, its values ranked by their number of patients after the pandemic.
-- uses: patient_table
WITH traits AS (
    SELECT cohort,
           unnest(['diagnosis', 'specialty', 'functional_class', 'age', 'stay_days']) AS trait,
           unnest([diagnosis, specialty, functional_class, NULL, NULL]) AS label,
           unnest([NULL, NULL, NULL, age, discharged_on - admitted_on])::INT AS number
    FROM patient_table
), counts AS (
    SELECT trait, label, number, count(*) FILTER (cohort = 'pre') AS n_pre,
           count(*) FILTER (cohort = 'post') AS n_post
    FROM traits WHERE label IS NOT NULL OR number IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY trait ORDER BY n_post DESC, label, number)::INT AS rank_no,
       if(n_pre = 0, 0, round_even(10000 * n_pre / sum(n_pre) OVER whole, 0) / 100) AS pre_pct,
       round_even(10000 * n_post / sum(n_post) OVER whole, 0) / 100 AS post_pct
FROM counts
WINDOW whole AS (PARTITION BY trait)
QUALIFY n_post > 0
