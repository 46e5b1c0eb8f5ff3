-- Each missing, unreadable or overlong field of each feed record.
-- uses: typed_feed
WITH raw AS (
    FROM (SELECT * EXCLUDE (delivered_at, location) FROM crash_feed)
    UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS(* EXCLUDE (delivery_id))))
), readable AS (
    FROM (SELECT delivery_id,
                 COLUMNS('^(collision_id|crash_date|l.*itude|number_of_.*)$')::VARCHAR,
                 nullif(regexp_extract(crash_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$'), '') AS crash_time
          FROM typed_feed)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (delivery_id))))
)
SELECT delivery_id, field, 'missing' AS problem, raw_value
FROM raw
WHERE raw_value IS NULL AND field IN ('collision_id', 'crash_date', 'crash_time')
UNION ALL
SELECT delivery_id, field, 'unreadable', raw_value
FROM raw JOIN readable USING (delivery_id, field)
WHERE raw_value IS NOT NULL AND value IS NULL
UNION ALL
SELECT delivery_id, field, 'too_long', raw_value
FROM raw
WHERE strlen(raw_value) > CASE WHEN field IN ('crash_time', 'zip_code') THEN 10
                               WHEN field = 'borough' THEN 50
                               WHEN regexp_matches(field, 'street|vehicle') THEN 255 END
