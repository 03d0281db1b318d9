-- The highest plausible value of each limited measure, per cohort.
SELECT cohort, unnest(names) AS column_name, upper_limit::DOUBLE AS upper_limit
FROM (VALUES
    ('pre', ['weight', 'height', 'heart_rate'], 200),
    ('pre', ['bmi', 'spo2'], 100),
    ('pre', ['thigh_girth', 'waist_girth', 'fold_abdomen'], 150),
    ('pre', ['fold_triceps'], 73),
    ('pre', ['fold_thigh'], 90),
    ('pre', ['hba1c', 'glucose'], 250),
    ('pre', ['ldl', 'hdl'], 350),
    ('pre', ['cholesterol'], 450),
    ('pre', ['triglycerides'], 700),
    ('pre', ['microalbumin'], 8000),
    ('pre', ['tsh', 'gfr2'], 900),
    ('post', ['glucose', 'triglycerides'], 1000),
    ('post', ['cigarettes', 'smoking_years'], 90),
    ('post', ['ldl', 'hdl'], 350),
    ('post', ['cholesterol'], 450),
    ('post', ['tsh'], 400),
    ('post', ['gfr2'], 270)
) t(cohort, names, upper_limit)
