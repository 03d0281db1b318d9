-- The cells of the cleaned checkups.
-- uses: checked_cells
SELECT * FROM checked_cells
QUALIFY count(failed_step) OVER (PARTITION BY checkup_id) = 0 AND decision = 'kept'
