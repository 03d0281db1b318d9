-- The checkup columns, with the stretches of the form that each lies in.
WITH numbered AS (
    SELECT column_name, row_number() OVER () AS n FROM (DESCRIBE checkups)
), stretches AS (
    SELECT stretch, a.n AS first_n, b.n AS last_n
    FROM (VALUES ('measures', 'weight', 'smoking_years'), ('core', 'weight', 'gfr2'),
                 ('answers', 'bmi_class', 'care_setting'), ('old', 'diabetes_risk', 'copd_grade'),
                 ('new', 'ankle_index', 'needs_doctor'), ('extras', 'other_dx', 'lipids_on'),
                 ('visit', 'visit_time', 'next_visit_on'), ('closing', 'notes', 'referral'))
        t(stretch, first_name, last_name)
    JOIN numbered a ON a.column_name = first_name
    JOIN numbered b ON b.column_name = last_name
)
SELECT column_name, list(coalesce(stretch, '')) AS stretches
FROM numbered LEFT JOIN stretches ON n BETWEEN first_n AND last_n
GROUP BY column_name
