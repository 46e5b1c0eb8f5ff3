-- Each id's rows in the export and the feed, and whether the two agree.
-- uses: typed_export, typed_feed
WITH records AS (
    SELECT collision_id, delivered_at, delivery_id,
           to_json((crash_date, borough, on_street_name, contributing_factor_vehicle_1,
                    try_cast(regexp_extract(crash_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$') || ':00' AS TIME),
                    [UNPACK(COLUMNS('^number_of_'))])) AS facts
    FROM (FROM typed_export UNION ALL BY NAME FROM typed_feed)
    WHERE collision_id IS NOT NULL
)
SELECT collision_id, count(*) - count(delivery_id) AS export_rows, count(delivery_id) AS feed_rows,
       CASE WHEN feed_rows = 0 THEN 'export_only'
            WHEN export_rows = 0 THEN 'feed_only'
            WHEN list_contains(list(facts) FILTER (delivery_id IS NULL),
                               first(facts ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC))
            THEN 'same'
            ELSE 'changed' END AS status
FROM records
GROUP BY collision_id
