-- The numbers of rows and of filled values for every source column.
-- uses: source_columns, source_cells
SELECT c.*, count(s.table_name) AS n_rows, count(cell) AS n_filled
FROM source_columns c
LEFT JOIN source_cells s ON s.table_name = c.table_name AND s.column_name = c.column_name
GROUP BY ALL
