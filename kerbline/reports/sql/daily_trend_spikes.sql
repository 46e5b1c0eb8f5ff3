-- Each borough's daily series with moving means and spike days.
-- uses: borough_days
SELECT *,
       CASE WHEN count(*) OVER last_week = 7 THEN avg(collisions) OVER last_week END AS mean_7,
       CASE WHEN count(*) OVER baseline = 28 THEN avg(collisions) OVER baseline END AS baseline_28,
       coalesce(baseline_28 > 0 AND collisions > 2 * baseline_28, false) AS spike
FROM borough_days
WINDOW last_week AS (PARTITION BY borough ORDER BY crash_date ROWS 6 PRECEDING),
       baseline AS (PARTITION BY borough ORDER BY crash_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
