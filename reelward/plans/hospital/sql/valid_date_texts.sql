-- Each date text of the members and discharges that is a real day, with or without a time.
SELECT date_text, TRY_CAST(date_text[:10] AS DATE) AS parsed
FROM (SELECT birth_date AS date_text FROM members
      UNION SELECT admitted_at FROM discharges
      UNION SELECT discharged_at FROM discharges)
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND date_text >= '0001' AND parsed IS NOT NULL
