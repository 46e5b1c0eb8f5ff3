-- Totals within 100 metres of each fatal site, by the haversine formula.
-- uses: identified_export
WITH points AS (
    SELECT latitude, longitude, injured, killed FROM identified_export WHERE valid_point
), sites AS (
    SELECT latitude, longitude, count(*) AS fatal_collisions FROM points WHERE killed > 0 GROUP BY ALL
)
SELECT site.*, count(*) AS nearby_collisions,
       sum(injured)::BIGINT AS nearby_injured, sum(killed)::BIGINT AS nearby_killed
FROM sites AS site
JOIN points AS near ON near.latitude BETWEEN site.latitude - 0.001 AND site.latitude + 0.001
WHERE sin(radians(near.latitude - site.latitude) / 2) ^ 2
      + cos(radians(near.latitude)) * cos(radians(site.latitude))
        * sin(radians(near.longitude - site.longitude) / 2) ^ 2
      <= sin(100 / 6371000 / 2) ^ 2
GROUP BY ALL
