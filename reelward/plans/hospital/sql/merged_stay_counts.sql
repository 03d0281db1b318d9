-- Each patient's stays and last diagnosis over the discharges and the feed together.
-- uses: feed_records, cohort_years
SELECT cohort, patient_id, count(*) AS stays, count(*) FILTER (is_feed) AS n_added,
       last(diagnosis ORDER BY is_feed, id) AS last_diagnosis,
       CASE WHEN bool_and(is_feed) THEN 'inserted' WHEN bool_or(is_feed) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT false AS is_feed, row_id AS id, patient_id, yr, diagnosis FROM discharges
      UNION ALL
      SELECT true, line_id, patient_id, yr, diagnosis FROM feed_records)
JOIN cohort_years USING (yr)
WHERE patient_id IS NOT NULL
GROUP BY cohort, patient_id
