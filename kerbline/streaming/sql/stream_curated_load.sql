-- The feed records that have an id, in the warehouse shape after their delivery id.
-- uses: warehouse_rows
SELECT * EXCLUDE (origin) FROM warehouse_rows WHERE origin = 'feed'
