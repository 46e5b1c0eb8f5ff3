-- Chains of reports at one point, at most 15 minutes apart, that hold several ids.
-- uses: identified_export
WITH reports AS (
    SELECT DISTINCT collision_id, latitude, longitude, crash_timestamp
    FROM identified_export
    WHERE valid_point AND crash_timestamp IS NOT NULL
), flagged AS (
    SELECT *, coalesce(crash_timestamp > lag(crash_timestamp) OVER point + INTERVAL 15 MINUTE, true) AS opens
    FROM reports
    WINDOW point AS (PARTITION BY latitude, longitude ORDER BY crash_timestamp)
), chained AS (
    SELECT * EXCLUDE (opens), max(crash_timestamp) FILTER (opens) OVER point AS group_start
    FROM flagged
    WINDOW point AS (PARTITION BY latitude, longitude ORDER BY crash_timestamp)
)
SELECT *, min(collision_id) OVER members AS lead_id, count(DISTINCT collision_id) OVER members AS group_ids
FROM chained
WINDOW members AS (PARTITION BY latitude, longitude, group_start)
QUALIFY group_ids > 1
