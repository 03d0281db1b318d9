-- Each cohort's answers to the grades, conditions and classes of the checkups, commonest first.
-- uses: checkup_cells, checkup_columns
SELECT cohort, column_name, cell, count(*) AS n_rows,
       row_number() OVER (PARTITION BY cohort, column_name ORDER BY count(*) DESC, cell) AS rank_no
FROM checkup_cells JOIN checkup_columns USING (column_name)
WHERE stretches && ['answers', 'old', 'new'] AND cell IS NOT NULL
GROUP BY cohort, column_name, cell
