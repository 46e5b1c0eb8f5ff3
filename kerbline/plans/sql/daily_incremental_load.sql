-- The curated records dated after the newest readable mark, with the mark that follows.
-- uses: warehouse_rows, typed_feed
WITH saved AS (
    SELECT version_id, (CASE WHEN json_valid(body) THEN body END) ->> 'last_collision_date' AS text
    FROM load_state
), mark AS (
    SELECT coalesce(max_by(try_cast(text AS DATE), version_id), DATE '-infinity')
    FROM saved
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT * EXCLUDE (origin, delivery_id), (SELECT max(crash_date) FROM typed_feed) AS new_mark
FROM warehouse_rows
WHERE origin = 'feed' AND crash_date > (FROM mark)
