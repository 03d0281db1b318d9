-- The position and type of every column of the source tables.
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
FROM (
    SELECT 'movies' AS table_name, row_number() OVER () AS column_no, * FROM (DESCRIBE movies)
    UNION ALL SELECT 'ratings', row_number() OVER (), * FROM (DESCRIBE ratings)
    UNION ALL SELECT 'members', row_number() OVER (), * FROM (DESCRIBE members)
    UNION ALL SELECT 'discharges', row_number() OVER (), * FROM (DESCRIBE discharges)
    UNION ALL SELECT 'checkups', row_number() OVER (), * FROM (DESCRIBE checkups)
)
