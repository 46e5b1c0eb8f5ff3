-- The runs of deliveries with equal content of each collision.
-- uses: typed_feed
WITH contents AS (
    SELECT delivery_id,
           to_json([UNPACK(COLUMNS(* EXCLUDE (delivery_id, delivered_at, collision_id, location))),
                    location.latitude, location.longitude, location.address]) AS content
    FROM crash_feed
), flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER history AS opens,
           row_number() OVER history AS position, count(*) OVER (PARTITION BY collision_id) AS total
    FROM typed_feed JOIN contents USING (delivery_id)
    WHERE collision_id IS NOT NULL
    WINDOW history AS (PARTITION BY collision_id ORDER BY delivered_at, delivery_id)
)
SELECT collision_id, (row_number() OVER versions)::INT AS version_no, delivery_id,
       delivered_at AS valid_from, lead(delivered_at) OVER versions AS valid_to,
       lead(position, 1, total + 1) OVER versions - position AS deliveries,
       number_of_persons_injured AS injured, number_of_persons_killed AS killed
FROM flagged
WHERE opens
WINDOW versions AS (PARTITION BY collision_id ORDER BY position)
