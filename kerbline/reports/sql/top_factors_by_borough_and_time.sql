-- The five most mentioned stated factors per borough and time of day.
-- uses: identified_export
SELECT borough, time_of_day,
       (row_number() OVER (PARTITION BY borough, time_of_day ORDER BY count(*) DESC, factor))::INT AS rank,
       factor, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY borough, time_of_day) AS share
FROM (SELECT coalesce(borough, 'Unknown') AS borough, time_of_day, unnest(factors) AS factor
      FROM identified_export)
WHERE factor NOT IN ('', 'Unspecified')
GROUP BY borough, time_of_day, factor
QUALIFY rank <= 5
