-- Each patient's stays and last diagnosis in both cohorts.
-- uses: last_discharges
SELECT patient_id,
       CASE WHEN post.stays IS NULL THEN 'pre_only' WHEN pre.stays IS NULL THEN 'post_only'
            ELSE 'both' END AS presence,
       coalesce(pre.stays, 0) AS pre_stays, coalesce(post.stays, 0) AS post_stays,
       pre.diagnosis AS pre_diagnosis, post.diagnosis AS post_diagnosis
FROM (SELECT * FROM last_discharges WHERE cohort = 'pre') pre
FULL JOIN (SELECT * FROM last_discharges WHERE cohort = 'post') post USING (patient_id)
