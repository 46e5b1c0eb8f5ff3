-- Six rankings of points, boroughs, intersections and streets.
WITH members AS (
    SELECT 'points_raw' AS section, latitude, longitude
    FROM crash_export WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL BY NAME
    SELECT 'points' AS section, latitude, longitude
    FROM crash_export
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
    UNION ALL BY NAME
    SELECT 'boroughs_raw' AS section, borough AS name FROM crash_export
    UNION ALL BY NAME
    SELECT 'boroughs' AS section, borough AS name FROM crash_export WHERE borough <> '0'
    UNION ALL BY NAME
    SELECT 'intersections' AS section, on_street_name AS name, cross_street_name AS cross_name
    FROM crash_export WHERE on_street_name IS NOT NULL AND cross_street_name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'streets' AS section, on_street_name AS name FROM crash_export WHERE on_street_name IS NOT NULL
)
SELECT section,
       (row_number() OVER (
           PARTITION BY section
           ORDER BY count(*) DESC, name NULLS FIRST, cross_name, latitude, longitude
       ))::INT AS rank,
       name, cross_name, latitude, longitude, count(*) AS collisions
FROM members
GROUP BY section, name, cross_name, latitude, longitude
QUALIFY rank <= 10 OR section LIKE 'boroughs%'
