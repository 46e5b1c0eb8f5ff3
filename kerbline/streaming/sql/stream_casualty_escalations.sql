-- Collisions whose newest usable report has more injured or killed than their first.
-- uses: typed_feed
WITH ends AS (
    SELECT collision_id, min(delivered_at) AS first_at, max(delivered_at) AS latest_at,
           first(injured ORDER BY delivered_at, delivery_id) AS first_injured,
           last(injured ORDER BY delivered_at, delivery_id) AS latest_injured,
           first(killed ORDER BY delivered_at, delivery_id) AS first_killed,
           last(killed ORDER BY delivered_at, delivery_id) AS latest_killed
    FROM typed_feed
    WHERE collision_id IS NOT NULL AND number_of_persons_injured >= 0 AND number_of_persons_killed >= 0
    GROUP BY ALL
)
SELECT *, first_killed = 0 AND latest_killed > 0 AS became_fatal
FROM ends
WHERE latest_killed > first_killed OR latest_injured > first_injured
