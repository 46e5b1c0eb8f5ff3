-- Deliveries with casualties at one of the export's 100 most frequent pairs of streets.
-- uses: typed_feed
WITH hotspots AS (
    SELECT on_street_name, cross_street_name, count(*) AS past_collisions,
           (row_number() OVER (
               ORDER BY count(*) DESC, on_street_name, cross_street_name
           ))::INT AS hotspot_rank
    FROM crash_export
    WHERE on_street_name IS NOT NULL AND cross_street_name IS NOT NULL
    GROUP BY on_street_name, cross_street_name
    QUALIFY hotspot_rank <= 100
)
SELECT delivery_id, id_text AS collision_id, on_street_name, cross_street_name,
       hotspot_rank, past_collisions, injured, killed
FROM typed_feed JOIN hotspots USING (on_street_name, cross_street_name)
WHERE id_text IS NOT NULL AND (injured > 0 OR killed > 0)
