-- Collisions by hour, month, year and day of week.
-- uses: identified_export
WITH members AS (
    SELECT unnest(['hour', 'month', 'year', 'day_of_week']) AS profile,
           unnest([hour(crash_timestamp), month(crash_date), year(crash_date),
                   dayofweek(crash_date) + 1])::INT AS bucket
    FROM identified_export
)
SELECT profile, bucket, count(*) AS collisions,
       (row_number() OVER (
           PARTITION BY profile
           ORDER BY CASE profile WHEN 'hour' THEN -count(*) END, bucket NULLS FIRST
       ))::INT AS sort_order
FROM members
GROUP BY profile, bucket
