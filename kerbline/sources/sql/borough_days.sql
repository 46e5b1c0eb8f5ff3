-- Collisions per named borough and day, from the first day to the last.
-- uses: typed_export
WITH counted AS (
    SELECT borough, crash_date, count(*) AS collisions
    FROM typed_export
    WHERE collision_id IS NOT NULL AND crash_date IS NOT NULL AND borough <> '0'
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY))::DATE AS crash_date
    FROM counted
), grid AS (
    SELECT borough, unnest((SELECT list(crash_date) FROM days)) AS crash_date
    FROM (SELECT DISTINCT borough FROM counted)
)
SELECT borough, crash_date, coalesce(collisions, 0) AS collisions
FROM grid LEFT JOIN counted USING (borough, crash_date)
