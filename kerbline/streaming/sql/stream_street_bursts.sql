-- Chains of reports on one street, at most 30 minutes apart, that hold several ids.
-- uses: typed_feed
WITH flagged AS (
    SELECT on_street_name AS street, crash_timestamp, collision_id,
           coalesce(crash_timestamp > lag(crash_timestamp) OVER along + INTERVAL 30 MINUTE, true) AS opens
    FROM typed_feed
    WHERE collision_id IS NOT NULL AND on_street_name IS NOT NULL AND crash_timestamp IS NOT NULL
    WINDOW along AS (PARTITION BY on_street_name ORDER BY crash_timestamp)
), chained AS (
    SELECT *, max(crash_timestamp) FILTER (opens) OVER along AS started_at
    FROM flagged
    WINDOW along AS (PARTITION BY street ORDER BY crash_timestamp)
)
SELECT street, started_at, max(crash_timestamp) AS ended_at,
       count(DISTINCT collision_id) AS collisions, count(*) AS reports
FROM chained
GROUP BY ALL
HAVING collisions > 1
