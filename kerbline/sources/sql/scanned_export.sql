-- The CSV lines in the shape of the export table, with each id's text beside its number.
-- uses: export_csv_scan
SELECT * EXCLUDE (file_id, line_no, malformed, collision_id, latitude, longitude),
       collision_id AS id_text,
       try_cast(regexp_extract(collision_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS collision_id,
       nullif(nullif(try_cast(regexp_extract(
           COLUMNS('^l.*itude$'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
       ) AS DOUBLE), 'inf'), '-inf') AS "\0"
FROM export_csv_scan
