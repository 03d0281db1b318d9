-- Every cell of the source tables as text, NaN being null.
-- uses: source_columns
SELECT table_name, record_yr, column_name, data_type,
       CASE WHEN data_type <> 'double' OR NOT isnan(TRY_CAST(cell AS DOUBLE)) THEN cell END AS cell
FROM (
    SELECT 'movies' AS table_name, COLUMNS(*)::VARCHAR FROM movies
    UNION ALL BY NAME SELECT 'ratings' AS table_name, COLUMNS(*)::VARCHAR FROM ratings
    UNION ALL BY NAME
    SELECT 'members' AS table_name, yr AS record_yr, COLUMNS(*)::VARCHAR FROM members
    UNION ALL BY NAME
    SELECT 'discharges' AS table_name, yr AS record_yr, COLUMNS(*)::VARCHAR FROM discharges
    UNION ALL BY NAME
    SELECT 'checkups' AS table_name, yr AS record_yr, COLUMNS(*)::VARCHAR FROM checkups
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, record_yr)))
JOIN source_columns USING (table_name, column_name)
