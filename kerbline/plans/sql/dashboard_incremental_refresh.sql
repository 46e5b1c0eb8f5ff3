-- Monthly totals of all latest deliveries, beside the counts as they stood on 2024-10-01.
-- uses: typed_feed, latest_feed
WITH earlier AS (
    SELECT *
    FROM typed_feed
    WHERE collision_id IS NOT NULL AND delivered_at < '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
), versions AS (
    SELECT *, true AS is_current FROM latest_feed UNION ALL SELECT *, false FROM earlier
)
SELECT date_trunc('month', crash_date)::DATE AS month_start, coalesce(borough, 'Unknown') AS borough,
       count(*) FILTER (is_current) AS collisions,
       (sum(injured) FILTER (is_current))::BIGINT AS injured,
       (sum(killed) FILTER (is_current))::BIGINT AS killed,
       count(*) FILTER (NOT is_current) AS previous_collisions
FROM versions
WHERE crash_date IS NOT NULL
GROUP BY ALL
HAVING collisions > 0
