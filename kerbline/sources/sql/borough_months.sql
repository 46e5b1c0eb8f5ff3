-- Collisions per named borough and month, from the first month to the last.
-- uses: borough_days
SELECT borough, date_trunc('month', crash_date)::DATE AS month_start, sum(collisions)::BIGINT AS collisions
FROM borough_days
GROUP BY ALL
