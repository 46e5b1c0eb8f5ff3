-- The collisions that two undisturbed loads store, the first of them on 2024-01-01.
-- uses: typed_feed
WITH first_run AS (
    SELECT *, 1 AS run_no FROM typed_feed WHERE delivered_at < '2024-01-01' AND crash_date IS NOT NULL
), second_run AS (
    SELECT *, 2 AS run_no
    FROM typed_feed
    WHERE crash_date > (SELECT coalesce(max(crash_date), DATE '-infinity') FROM first_run)
)
SELECT collision_id, delivery_id, crash_date, run_no,
       (SELECT max(crash_date) FROM typed_feed) AS final_mark
FROM (FROM first_run UNION ALL FROM second_run)
WHERE collision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collision_id
                           ORDER BY run_no, delivered_at DESC, delivery_id DESC) = 1
