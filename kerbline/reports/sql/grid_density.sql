-- Totals per map cell and over the three by three cells around it.
-- uses: identified_export
WITH cells AS (
    SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x,
           count(*) AS collisions, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
    FROM identified_export
    WHERE valid_point
    GROUP BY ALL
)
SELECT own.*, sum(near.collisions)::BIGINT AS nearby_collisions
FROM cells AS own
JOIN cells AS near ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
                  AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
GROUP BY ALL
