-- How often every value of every column occurs in the cleaned tables, per cohort.
-- uses: clean_members_pre, clean_members_post, clean_discharges, clean_cells, source_columns
WITH records AS (
    SELECT 'members' AS table_name, 'pre' AS cohort, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_members_pre)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'members', 'post', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_members_post)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'discharges', cohort, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_discharges)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id, cohort)))
), typed AS (
    SELECT *, table_name = 'members' AND cohort = 'post' AND column_name = 'age' AS is_reading
    FROM records
    UNION ALL
    SELECT table_name, cohort, column_name, if(is_whole, x::BIGINT::VARCHAR, cell),
           data_type = 'double' AND NOT is_whole
    FROM (SELECT *, column_name = 'spo2'
                    OR cohort = 'post' AND column_name IN ('cigarettes', 'smoking_years')
                    AS is_whole
          FROM clean_cells JOIN source_columns USING (column_name))
    WHERE table_name = 'checkups' AND column_name <> 'row_id'
), counts AS (
    SELECT table_name, cohort, column_name, if(is_reading, NULL, cell) AS cell,
           if(is_reading, TRY_CAST(cell AS DOUBLE), NULL) AS reading, count(*) AS n_rows
    FROM typed GROUP BY ALL
)
SELECT table_name, cohort, column_name,
       row_number() OVER (own ORDER BY n_rows DESC, reading NULLS LAST, cell NULLS LAST) AS rank_no,
       cell, reading, n_rows, 100 * n_rows / sum(n_rows) OVER own AS pct
FROM counts
WINDOW own AS (PARTITION BY table_name, cohort, column_name)
