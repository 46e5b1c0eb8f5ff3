-- The mean ratio of each month's daily level to the centred 13-month trend.
-- uses: borough_months
WITH spans AS (
    SELECT borough, month(month_start) AS month,
           list(collisions / day(last_day(month_start))) OVER (
               PARTITION BY borough ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
           ) AS levels
    FROM borough_months
), ratios AS (
    SELECT borough, month,
           levels[7] / nullif((list_sum(levels[2:12]) + (levels[1] + levels[13]) / 2) / 12, 0) AS ratio
    FROM spans
), grid AS (
    SELECT borough, unnest(range(1, 13))::INT AS month FROM (SELECT DISTINCT borough FROM spans)
)
SELECT borough, grid.month, count(ratio)::INT AS years, avg(ratio) AS seasonal_index
FROM grid LEFT JOIN ratios USING (borough, month)
GROUP BY ALL
