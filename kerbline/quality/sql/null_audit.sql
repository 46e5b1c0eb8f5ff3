-- Rows without an id, and rows with an id but no date or no time.
SELECT 'collision_id' AS missing_field, * FROM crash_export WHERE collision_id IS NULL
UNION ALL
SELECT 'crash_date', * FROM crash_export WHERE collision_id IS NOT NULL AND crash_date IS NULL
UNION ALL
SELECT 'crash_time', * FROM crash_export WHERE collision_id IS NOT NULL AND crash_time IS NULL
