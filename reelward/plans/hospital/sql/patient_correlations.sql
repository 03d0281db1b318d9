-- Correlations of age, stays and the core measures before the pandemic.
-- uses: patient_table, clean_cells, checkup_columns
WITH variables AS (
    SELECT column_name AS name FROM checkup_columns WHERE stretches && ['core']
    UNION ALL SELECT unnest(['age', 'stays'])
), measured AS (
    SELECT patient_id, column_name AS name, x
    FROM patient_table p JOIN clean_cells ON checkup_id = checkup_row_id
    WHERE p.cohort = 'pre' AND stretches && ['core']
    UNION ALL
    SELECT patient_id, unnest(['age', 'stays']), unnest([age, stays])
    FROM patient_table WHERE cohort = 'pre'
), correlated AS (
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END
               AS correlation
    FROM measured a JOIN measured b USING (patient_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n_patients, correlation
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM variables a, variables b)
LEFT JOIN correlated USING (variable_a, variable_b)
