-- The member records of 2021 and 2022, with their towns repaired.
-- uses: valid_date_texts
WITH folded AS (
    SELECT row_id, patient_id, yr, month_name, parsed AS birth_date,
           CASE WHEN NOT isnan(age) THEN age END AS age, sex, life_stage, age_band,
           coalesce(a.town, m.town) AS town
    FROM members m
    LEFT JOIN town_aliases a ON a.locality = m.town
    LEFT JOIN valid_date_texts ON date_text = m.birth_date
    WHERE yr IN (2021, 2022)
)
SELECT * REPLACE (coalesce(town, (SELECT town FROM folded WHERE town IS NOT NULL
                                  GROUP BY town ORDER BY count(*) DESC, town LIMIT 1)) AS town)
FROM folded
