-- Every value of each text column of the member records, per cohort.
-- uses: source_cells, cohort_years
SELECT DISTINCT cohort, column_name, cell
FROM source_cells JOIN cohort_years ON yr = record_yr
WHERE table_name = 'members' AND data_type = 'string'
