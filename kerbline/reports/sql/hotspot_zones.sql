-- Dense cells with the least cell that each reaches through touching dense cells.
-- uses: identified_export
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x, count(*) AS collisions
    FROM identified_export
    WHERE valid_point
    GROUP BY cell_y, cell_x
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS source FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, source
    FROM reached
    JOIN dense ON dense.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1
              AND dense.cell_x BETWEEN reached.cell_x - 1 AND reached.cell_x + 1
    WHERE source < [dense.cell_y, dense.cell_x]
)
SELECT cell_y, cell_x, collisions, min(source)[1] AS zone_y, min(source)[2] AS zone_x,
       count(*) OVER members AS zone_cells, (sum(collisions) OVER members)::BIGINT AS zone_collisions
FROM dense JOIN reached USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, collisions
WINDOW members AS (PARTITION BY min(source))
