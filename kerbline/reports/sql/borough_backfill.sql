-- Each row's own borough, or else the one that most rows of its map cell name.
-- uses: identified_export
WITH placed AS (
    SELECT collision_id, CASE WHEN borough NOT IN ('0', 'Unknown') THEN borough END AS reported,
           CASE WHEN valid_point THEN floor(latitude * 200)::INT END AS cell_y,
           CASE WHEN valid_point THEN floor(longitude * 200)::INT END AS cell_x
    FROM identified_export
), winners AS (
    SELECT cell_y, cell_x, reported AS winner,
           count(*) / sum(count(*)) OVER (PARTITION BY cell_y, cell_x) AS share
    FROM placed
    WHERE reported IS NOT NULL
    GROUP BY cell_y, cell_x, reported
    QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY count(*) DESC, reported) = 1
)
SELECT collision_id, coalesce(reported, winner, 'Unknown') AS borough,
       CASE WHEN reported IS NOT NULL THEN 'reported'
            WHEN winner IS NOT NULL THEN 'inferred'
            ELSE 'none' END AS basis,
       CASE WHEN reported IS NULL THEN share END AS vote_share
FROM placed LEFT JOIN winners USING (cell_y, cell_x)
