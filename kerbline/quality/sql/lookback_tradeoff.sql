-- The ids with a dated delivery that a nightly load with each look-back would fetch.
-- uses: typed_feed
WITH marked AS (
    SELECT *, max(crash_date) OVER (ORDER BY delivered_at::DATE
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM typed_feed
    WHERE crash_date IS NOT NULL
)
SELECT lookback_days,
       count(DISTINCT collision_id) FILTER (mark IS NULL OR crash_date > mark - lookback_days) AS fetched,
       count(DISTINCT collision_id) - fetched AS missed,
       fetched / count(DISTINCT collision_id) AS coverage
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30, 60, 90, 180, 365]) AS lookback_days FROM marked)
WHERE collision_id IS NOT NULL
GROUP BY lookback_days
