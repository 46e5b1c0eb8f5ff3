-- The key facts of each collision's newest delivery.
-- uses: latest_feed
SELECT collision_id, delivery_id, delivered_at, crash_date, crash_time, borough,
       number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1
FROM latest_feed
