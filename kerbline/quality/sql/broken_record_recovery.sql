-- The second halves of split records, with their values moved nine columns to the right.
WITH realigned AS (
    SELECT crash_time AS number_of_persons_injured,
           borough AS number_of_persons_killed,
           zip_code AS number_of_pedestrians_injured,
           regexp_replace(latitude::VARCHAR, '\.0$', '') AS number_of_pedestrians_killed,
           regexp_replace(longitude::VARCHAR, '\.0$', '') AS number_of_cyclist_injured,
           location AS number_of_cyclist_killed,
           on_street_name AS number_of_motorist_injured,
           cross_street_name AS number_of_motorist_killed,
           off_street_name AS contributing_factor_vehicle_1,
           number_of_persons_injured AS contributing_factor_vehicle_2,
           number_of_persons_killed AS contributing_factor_vehicle_3,
           number_of_pedestrians_injured AS contributing_factor_vehicle_4,
           number_of_pedestrians_killed AS contributing_factor_vehicle_5,
           number_of_cyclist_injured AS collision_id,
           number_of_cyclist_killed AS vehicle_type_code_1,
           number_of_motorist_injured AS vehicle_type_code_2,
           number_of_motorist_killed AS vehicle_type_code_3,
           contributing_factor_vehicle_1 AS vehicle_type_code_4,
           contributing_factor_vehicle_2 AS vehicle_type_code_5
    FROM crash_export
    WHERE collision_id IS NULL
      AND list_count([UNPACK(COLUMNS('factor_vehicle_[2-5]|^vehicle_type'))]) = 0
      AND (length(crash_date) <> 10 OR try_strptime(crash_date, '%m/%d/%Y') IS NULL)
), typed AS (
    SELECT try_cast(regexp_extract(collision_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS collision_id,
           try_cast(regexp_extract(COLUMNS('^number_of_.*'), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS "\0",
           COLUMNS('vehicle')
    FROM realigned
)
SELECT * FROM typed WHERE collision_id IS NOT NULL AND number_of_persons_injured IS NOT NULL
