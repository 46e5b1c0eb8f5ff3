-- Repeated ids with their rows and their distinct rows.
SELECT collision_id, count(*) AS occurrences, count(DISTINCT crash_export) AS versions
FROM crash_export
GROUP BY collision_id
HAVING count(*) > 1
