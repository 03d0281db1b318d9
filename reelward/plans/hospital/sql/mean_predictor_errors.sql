-- Each fold's errors when the mean stays of the other folds is predicted.
-- uses: patient_table, patient_folds
SELECT cohort, fold10 AS fold, count(*) AS n_test, prediction,
       sqrt(avg((stays - prediction) ^ 2)) AS rmse, avg(abs(stays - prediction)) AS mae,
       avg(abs(stays - prediction) / stays) AS mape
FROM (
    SELECT *, avg(stays) OVER (PARTITION BY cohort ORDER BY fold10
                               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                               EXCLUDE GROUP) AS prediction
    FROM patient_table JOIN patient_folds USING (patient_id)
    WHERE age IS NOT NULL
)
WHERE prediction IS NOT NULL
GROUP BY ALL
