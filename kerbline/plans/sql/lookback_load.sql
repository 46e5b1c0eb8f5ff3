-- The latest delivery, among those within the look-back, of each id that the export lacks.
-- uses: typed_export, typed_feed
WITH stored AS (
    SELECT collision_id, crash_date FROM typed_export WHERE collision_id IS NOT NULL
), fetched AS (
    SELECT *, (SELECT max(crash_date) FROM stored) AS mark FROM typed_feed
)
SELECT collision_id, delivery_id, crash_date, borough, coalesce(crash_date <= mark, false) AS recovered
FROM fetched ANTI JOIN stored USING (collision_id)
WHERE collision_id IS NOT NULL AND crash_date > coalesce(mark - 30, DATE '-infinity')
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
