-- The feed records that have an id, in the warehouse shape.
-- uses: warehouse_rows
SELECT * EXCLUDE (origin, delivery_id) FROM warehouse_rows WHERE origin = 'feed'
