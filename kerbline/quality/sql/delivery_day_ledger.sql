-- Each delivery day's marks, and how its records fare against the mark before it.
-- uses: typed_feed
WITH marked AS (
    SELECT *, delivered_at::DATE AS delivery_day,
           max(crash_date) OVER (
               ORDER BY delivery_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS mark_before,
           max(crash_date) OVER (ORDER BY delivery_day) AS mark_after
    FROM typed_feed
)
SELECT delivery_day, mark_before, mark_after, count(*) AS delivered,
       count(*) FILTER (crash_date IS NULL) AS undated,
       count(*) FILTER (crash_date > coalesce(mark_before, DATE '-infinity')) AS fresh,
       count(*) FILTER (crash_date <= mark_before) AS late,
       count(id_text) FILTER (crash_date > coalesce(mark_before, DATE '-infinity')) AS loaded
FROM marked
GROUP BY ALL
