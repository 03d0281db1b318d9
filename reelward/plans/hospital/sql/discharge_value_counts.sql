-- The values of each text column of the discharges, commonest first.
-- uses: source_cells
SELECT column_name, cell, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) AS rank_no
FROM source_cells
WHERE table_name = 'discharges' AND data_type = 'string' AND cell IS NOT NULL
GROUP BY column_name, cell
