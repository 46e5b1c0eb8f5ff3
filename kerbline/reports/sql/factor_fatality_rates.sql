-- Deaths per collision with and without each stated factor.
-- uses: identified_export
SELECT factor, count(*) AS accidents, sum(killed)::BIGINT AS fatalities, sum(killed) / count(*) AS rate,
       (all_killed - sum(killed)) / nullif(all_rows - count(*), 0) AS rate_without,
       rate / nullif(rate_without, 0) AS rate_ratio
FROM (SELECT *, unnest(list_distinct(factors)) AS factor
      FROM (SELECT factors, killed, count(*) OVER () AS all_rows, sum(killed) OVER () AS all_killed
            FROM identified_export))
WHERE factor NOT IN ('', 'Unspecified')
GROUP BY factor, all_rows, all_killed
