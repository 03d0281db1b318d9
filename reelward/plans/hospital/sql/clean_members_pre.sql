-- The member records of 2017 and 2018, with age, stage of life and sex repaired.
-- uses: valid_date_texts
WITH stated AS (
    SELECT row_id, patient_id, yr, month_name, sex, parsed AS born,
           coalesce(CASE WHEN NOT isnan(age) THEN trunc(age) END, 0) AS stated_age,
           list_position(['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO',
                          'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'], upper(month_name))
               AS month_no
    FROM members LEFT JOIN valid_date_texts ON date_text = birth_date
    WHERE yr IN (2017, 2018)
)
SELECT row_id, patient_id, yr, month_name,
       if(stated_age <> 0, stated_age, yr - year(born) - (month(born) > month_no)::INT)::INT AS age,
       CASE WHEN age <= 5 THEN 'Primera infancia' WHEN age <= 13 THEN 'Infancia'
            WHEN age <= 28 THEN 'Juventud' WHEN age <= 59 THEN 'Adultez'
            WHEN age > 59 THEN 'Vejez' END AS life_stage,
       if(sex IN ('F', 'M'), sex, 'Sin información') AS sex
FROM stated
WHERE stated_age <> 0 OR born IS NOT NULL
