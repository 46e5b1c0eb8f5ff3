-- The records of complete pulls that have an id, in the warehouse shape.
-- uses: pulled_records as crash_feed, warehouse_rows
SELECT delivery_id.*, * EXCLUDE (origin, delivery_id) FROM warehouse_rows WHERE origin = 'feed'
