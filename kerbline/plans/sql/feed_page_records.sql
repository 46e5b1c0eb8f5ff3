-- The fields of each object of each good response.
-- uses: good_responses
WITH records AS (
    SELECT response_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS record
    FROM good_responses
)
SELECT response_id, record_no,
       record ->> 'collision_id' AS collision_id,
       record ->> 'crash_date' AS crash_date,
       record ->> 'crash_time' AS crash_time,
       record ->> 'borough' AS borough,
       record ->> 'zip_code' AS zip_code,
       record ->> 'latitude' AS latitude,
       record ->> 'longitude' AS longitude,
       record ->> 'on_street_name' AS on_street_name,
       record ->> 'cross_street_name' AS cross_street_name,
       record ->> 'off_street_name' AS off_street_name,
       record ->> 'number_of_persons_injured' AS number_of_persons_injured,
       record ->> 'number_of_persons_killed' AS number_of_persons_killed,
       record ->> 'number_of_pedestrians_injured' AS number_of_pedestrians_injured,
       record ->> 'number_of_pedestrians_killed' AS number_of_pedestrians_killed,
       record ->> 'number_of_cyclist_injured' AS number_of_cyclist_injured,
       record ->> 'number_of_cyclist_killed' AS number_of_cyclist_killed,
       record ->> 'number_of_motorist_injured' AS number_of_motorist_injured,
       record ->> 'number_of_motorist_killed' AS number_of_motorist_killed,
       record ->> 'contributing_factor_vehicle_1' AS contributing_factor_vehicle_1,
       record ->> 'contributing_factor_vehicle_2' AS contributing_factor_vehicle_2,
       record ->> 'contributing_factor_vehicle_3' AS contributing_factor_vehicle_3,
       record ->> 'contributing_factor_vehicle_4' AS contributing_factor_vehicle_4,
       record ->> 'contributing_factor_vehicle_5' AS contributing_factor_vehicle_5,
       record ->> 'vehicle_type_code1' AS vehicle_type_code1,
       record ->> 'vehicle_type_code2' AS vehicle_type_code2,
       record ->> 'vehicle_type_code_3' AS vehicle_type_code_3,
       record ->> 'vehicle_type_code_4' AS vehicle_type_code_4,
       record ->> 'vehicle_type_code_5' AS vehicle_type_code_5,
       record ->> '$.location.latitude' AS location_latitude,
       record ->> '$.location.longitude' AS location_longitude,
       record ->> '$.location.address' AS location_address
FROM records
