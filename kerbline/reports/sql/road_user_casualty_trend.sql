-- Injuries and deaths per year, borough and kind of road user.
-- uses: identified_export
WITH users AS (
    SELECT year(crash_date)::INT AS year, coalesce(borough, 'Unknown') AS borough,
           unnest(['pedestrian', 'cyclist', 'motorist']) AS road_user,
           greatest(unnest(injured_counts[2:]), 0) AS hurt, greatest(unnest(killed_counts[2:]), 0) AS dead
    FROM identified_export
    WHERE crash_date IS NOT NULL
)
SELECT year, borough, road_user, count(*) FILTER (hurt > 0 OR dead > 0) AS collisions,
       sum(hurt)::BIGINT AS injured, sum(dead)::BIGINT AS killed,
       sum(dead) / nullif(sum(sum(dead)) OVER (PARTITION BY year, borough), 0) AS killed_share
FROM users
GROUP BY year, borough, road_user
