-- Totals for every subset of borough, year, time of day and severity.
-- uses: identified_export
WITH described AS (
    SELECT coalesce(borough, 'Unknown') AS borough, year(crash_timestamp)::INT AS year, time_of_day,
           injured, killed, injured_counts || killed_counts AS counts,
           CASE WHEN list_count(counts) < 8 OR list_sum(counts) > 2 THEN 'Severe'
                WHEN list_sum(counts) = 0 THEN 'Minor'
                ELSE 'Moderate' END AS severity_category
    FROM identified_export
)
SELECT grouping(borough, year, time_of_day, severity_category)::INT AS rolled_up,
       borough, year, time_of_day, severity_category,
       count(*) AS collisions, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM described
GROUP BY CUBE (borough, year, time_of_day, severity_category)
HAVING count(*) > 0
