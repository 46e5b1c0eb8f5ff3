-- Each collision's own point, swapped if need be, or else the commonest point of its corner.
-- uses: identified_export
WITH squares AS (
    SELECT floor(latitude) AS y, floor(longitude) AS x, count(*) AS n
    FROM identified_export
    WHERE valid_point AND latitude <> 0 AND longitude <> 0
    GROUP BY ALL
), checked AS (
    SELECT collision_id, latitude, longitude,
           CASE WHEN tidy_on <> '' AND tidy_cross <> '' THEN list_sort([tidy_on, tidy_cross]) END AS corner,
           CASE WHEN latitude = 0 OR longitude = 0 THEN NULL
                WHEN abs(longitude) <= 90 AND abs(latitude) <= 180
                     AND opposite.n >= 10 * coalesce(own.n, 0) THEN 'swapped'
                WHEN valid_point THEN 'reported' END AS own_basis
    FROM identified_export
    LEFT JOIN squares AS own ON own.y = floor(latitude) AND own.x = floor(longitude)
    LEFT JOIN squares AS opposite ON opposite.x = floor(latitude) AND opposite.y = floor(longitude)
), corners AS (
    SELECT corner, [latitude, longitude] AS winner
    FROM checked
    WHERE own_basis = 'reported'
    GROUP BY corner, winner
    QUALIFY row_number() OVER (PARTITION BY corner ORDER BY count(*) DESC, winner) = 1
), repaired AS (
    SELECT *, CASE own_basis WHEN 'swapped' THEN [longitude, latitude]
                             WHEN 'reported' THEN [latitude, longitude] ELSE winner END AS best
    FROM checked LEFT JOIN corners USING (corner)
)
SELECT collision_id, best[1] AS latitude, best[2] AS longitude,
       coalesce(own_basis, CASE WHEN winner IS NULL THEN 'none' ELSE 'corner' END) AS basis
FROM repaired
