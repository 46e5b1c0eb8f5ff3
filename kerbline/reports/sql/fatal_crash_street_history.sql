-- The collisions on each fatal collision's street before it.
-- uses: identified_export
WITH timed AS (
    SELECT collision_id, on_street_name AS street, crash_timestamp, injured, killed
    FROM identified_export
    WHERE on_street_name IS NOT NULL AND crash_timestamp IS NOT NULL
), pairs AS (
    SELECT fatal.*, earlier.crash_timestamp AS earlier_at, earlier.injured,
           earlier_at >= fatal.crash_timestamp - INTERVAL 365 DAY AS is_recent
    FROM (SELECT DISTINCT collision_id, street, crash_timestamp FROM timed WHERE killed > 0) AS fatal
    LEFT JOIN timed AS earlier
           ON earlier.street = fatal.street AND earlier.crash_timestamp < fatal.crash_timestamp
)
SELECT collision_id, street, crash_timestamp, count(*) FILTER (is_recent) AS prior_collisions,
       coalesce(sum(injured) FILTER (is_recent), 0)::BIGINT AS prior_injured,
       max(earlier_at) FILTER (injured > 0) AS last_injury_at
FROM pairs
GROUP BY ALL
