-- Ten bins of stays and ten of age per cohort.
-- uses: patient_table
WITH measured AS (
    SELECT cohort, unnest(['stays', 'age']) AS measure, unnest([stays, age])::DOUBLE AS x
    FROM patient_table
), bins AS (
    SELECT cohort, measure, low - if(low = high, 0.5, 0) AS start,
           if(low = high, 1, high - low) AS width, unnest(range(1, 11))::INT AS bin_no
    FROM (SELECT cohort, measure, min(x) AS low, max(x) AS high FROM measured GROUP BY ALL)
    WHERE low IS NOT NULL
)
SELECT cohort, measure, bin_no, start + width * (bin_no - 1) / 10 AS lower_edge,
       start + width * bin_no / 10 AS upper_edge,
       count(*) FILTER (10 * (x - start) >= width * (bin_no - 1)
                        AND (10 * (x - start) < width * bin_no OR bin_no = 10)) AS n_patients
FROM bins JOIN measured USING (cohort, measure)
GROUP BY ALL
