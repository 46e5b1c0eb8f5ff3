-- Each export row once.
SELECT DISTINCT * FROM crash_export
