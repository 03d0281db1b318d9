-- The status and the typed fields of each line of the feed.
WITH split AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){7}') AS is_well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM discharge_feed
    WHERE line_no > 1 AND raw_line <> ''
), judged AS (
    SELECT line_id,
           CASE WHEN NOT is_well_formed THEN 'malformed'
                WHEN regexp_full_match(fields[1], '[0-9]{1,18}')
                     AND regexp_full_match(fields[2], '[0-9]{4}') THEN 'ok'
                ELSE 'bad_number' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS f,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                      AND t >= '0001' THEN TRY_CAST(t AS TIMESTAMP) END FOR t IN f] AS times
    FROM split
)
SELECT line_id, status, f[1]::BIGINT AS patient_id, f[2]::INT AS yr, f[3] AS month_name,
       times[4] AS admitted_at, times[5] AS discharged_at, f[6] AS diagnosis, f[7] AS discharge_type
FROM judged
