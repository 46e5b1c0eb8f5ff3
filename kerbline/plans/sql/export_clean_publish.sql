-- The typed CSV records that have an id field.
-- uses: scanned_export as crash_export, typed_export
SELECT crash_date, crash_time, borough, zip_code, latitude, longitude, location,
       COLUMNS('_street_name$'), COLUMNS('^number_of_'), COLUMNS('^contributing_factor'), collision_id,
       vehicle_type_code1 AS vehicle_type_code_1, vehicle_type_code2 AS vehicle_type_code_2,
       COLUMNS('^vehicle_type_code_'), crash_timestamp
FROM typed_export
WHERE id_text IS NOT NULL
