-- The columns that only the later cohort keeps, with their numbers of values.
-- uses: checkup_column_decisions, clean_cells
SELECT pre.column_name, pre.decision AS pre_decision,
       count(DISTINCT if(stretches && ['measures'], (x + 0)::VARCHAR, cell)) AS n_post_values
FROM checkup_column_decisions pre
JOIN checkup_column_decisions post ON post.column_name = pre.column_name
LEFT JOIN clean_cells c ON c.cohort = 'post' AND c.column_name = pre.column_name
WHERE pre.cohort = 'pre' AND pre.decision <> 'kept'
  AND post.cohort = 'post' AND post.decision = 'kept'
GROUP BY ALL
