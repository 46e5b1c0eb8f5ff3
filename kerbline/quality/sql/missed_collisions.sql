-- Ids whose dated deliveries all came after the mark had reached their date.
-- uses: typed_feed
WITH marked AS (
    SELECT *, max(crash_date) OVER (ORDER BY delivered_at::DATE
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM typed_feed
    WHERE crash_date IS NOT NULL
)
SELECT collision_id, delivery_id, crash_date, mark, (mark - crash_date + 1)::INT AS lookback_days
FROM marked
WHERE collision_id IS NOT NULL
QUALIFY bool_and(coalesce(crash_date <= mark, false)) OVER (PARTITION BY collision_id)
    AND row_number() OVER (PARTITION BY collision_id ORDER BY delivered_at, delivery_id) = 1
