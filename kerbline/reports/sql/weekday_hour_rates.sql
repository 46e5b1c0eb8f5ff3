-- Totals and collisions per calendar day for each hour of the week.
-- uses: identified_export
WITH timed AS (
    SELECT *, dayofweek(crash_date) + 1 AS day_of_week, hour(crash_timestamp) AS hour
    FROM identified_export
    WHERE crash_timestamp IS NOT NULL
), calendar AS (
    SELECT dayofweek(day) + 1 AS day_of_week, count(*) AS dates
    FROM (SELECT unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY)) AS day FROM timed)
    GROUP BY ALL
), week AS (
    SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour FROM range(168)
)
SELECT week.day_of_week, week.hour, week.day_of_week IN (1, 7) AS is_weekend,
       count(collision_id) AS collisions,
       coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed,
       coalesce(dates, 0)::INT AS days, count(collision_id) / dates AS per_day
FROM week LEFT JOIN timed USING (day_of_week, hour) LEFT JOIN calendar USING (day_of_week)
GROUP BY week.day_of_week, week.hour, dates
