-- The export less one copy of each row.
SELECT * FROM crash_export EXCEPT ALL SELECT DISTINCT * FROM crash_export
