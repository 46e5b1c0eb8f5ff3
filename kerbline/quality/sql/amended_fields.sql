-- How often, and in what way, each field differs between consecutive deliveries of a collision.
-- uses: typed_feed
WITH cells AS (
    FROM (SELECT * EXCLUDE (delivered_at, collision_id, location),
                 location.latitude AS "location.latitude", location.longitude AS "location.longitude",
                 location.address AS "location.address"
          FROM crash_feed)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (delivery_id))))
), paired AS (
    SELECT field, value, lag(value) OVER history AS before,
           floor(epoch(delivered_at - lag(delivered_at) OVER history)) AS seconds
    FROM cells JOIN typed_feed USING (delivery_id)
    WHERE collision_id IS NOT NULL
    WINDOW history AS (PARTITION BY collision_id, field ORDER BY delivered_at, delivery_id)
)
SELECT field, count(*) AS amendments, count(*) FILTER (before IS NULL) AS filled,
       count(*) FILTER (value IS NULL) AS cleared, count(*) FILTER (value <> before) AS altered,
       avg(seconds) / 86400 AS mean_days
FROM paired
WHERE seconds IS NOT NULL AND value IS DISTINCT FROM before
GROUP BY ALL
