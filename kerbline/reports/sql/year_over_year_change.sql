-- Each borough's months against the same months a year earlier.
-- uses: borough_months
SELECT now.*,
       (sum(now.collisions) OVER (PARTITION BY now.borough, year(now.month_start)
                                  ORDER BY now.month_start))::BIGINT AS year_to_date,
       before.collisions AS year_before,
       (now.collisions - before.collisions) / nullif(before.collisions, 0) AS change
FROM borough_months AS now
LEFT JOIN borough_months AS before
       ON before.borough = now.borough AND before.month_start + INTERVAL 1 YEAR = now.month_start
