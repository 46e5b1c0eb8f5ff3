-- The latest delivery of each feed id, and the export rows of all other ids.
-- uses: typed_export, latest_feed
WITH merged AS (
    SELECT 'feed' AS origin, * FROM latest_feed
    UNION ALL BY NAME
    SELECT 'export' AS origin, *
    FROM typed_export ANTI JOIN latest_feed USING (collision_id)
    WHERE collision_id IS NOT NULL
)
SELECT collision_id, origin, crash_date, crash_time, borough, on_street_name,
       number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1
FROM merged
