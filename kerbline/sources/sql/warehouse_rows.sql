-- The export and feed rows that have an id, in the warehouse shape after their origin and delivery.
-- uses: typed_export, typed_feed
WITH records AS (
    SELECT 'export' AS origin, * FROM typed_export WHERE collision_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM typed_feed WHERE id_text IS NOT NULL
)
SELECT origin, delivery_id, collision_id, crash_timestamp, crash_date, crash_time,
       year(crash_timestamp)::INT AS year,
       month(crash_timestamp)::INT AS month,
       (dayofweek(crash_timestamp) + 1)::INT AS day_of_week,
       coalesce(day_of_week IN (1, 7), false) AS is_weekend,
       CASE WHEN hour(crash_timestamp) <= 5 THEN 'Late Night'
            WHEN hour(crash_timestamp) <= 11 THEN 'Morning'
            WHEN hour(crash_timestamp) <= 16 THEN 'Afternoon'
            WHEN hour(crash_timestamp) <= 20 THEN 'Evening'
            ELSE 'Night' END AS time_of_day,
       borough, zip_code, latitude, longitude, location, COLUMNS('_street_name$'),
       try_cast(number_of_persons_injured::BIGINT + number_of_pedestrians_injured
                + number_of_cyclist_injured + number_of_motorist_injured AS INT) AS total_injuries,
       try_cast(number_of_persons_killed::BIGINT + number_of_pedestrians_killed
                + number_of_cyclist_killed + number_of_motorist_killed AS INT) AS total_fatalities,
       CASE WHEN total_injuries::BIGINT + total_fatalities = 0 THEN 'Minor'
            WHEN total_injuries::BIGINT + total_fatalities <= 2 THEN 'Moderate'
            ELSE 'Severe' END AS severity_category,
       COLUMNS('^number_of_'), COLUMNS('^contributing_factor'), COLUMNS('^vehicle_type_code')
FROM records
