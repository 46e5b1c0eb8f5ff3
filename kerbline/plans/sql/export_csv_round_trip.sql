-- The export with null for empty text.
SELECT collision_id,
       nullif(COLUMNS('^(crash_.*|borough|zip_code)$'), '') AS "\0",
       latitude, longitude,
       nullif(COLUMNS('^(location|.*_street_name|number_of_.*|.*vehicle.*)$'), '') AS "\0"
FROM crash_export
