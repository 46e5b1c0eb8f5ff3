-- Each distinct feed record that has an id.
SELECT DISTINCT * EXCLUDE (delivery_id, delivered_at, location) FROM crash_feed WHERE collision_id IS NOT NULL
