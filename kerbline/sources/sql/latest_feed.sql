-- The newest delivery of each collision.
-- uses: typed_feed
SELECT *
FROM typed_feed
WHERE collision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
