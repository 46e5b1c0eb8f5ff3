-- Every export row with its date, timestamp and counts read, or null where they are unreadable.
WITH parsed AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'number_of_%' AND name <> 'crash_date'),
           try_cast(regexp_extract(COLUMNS('^number_of_.*'), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS "\0",
           CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND right(crash_date, 4) <> '0000'
                THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS crash_date
    FROM crash_export
)
SELECT * RENAME (vehicle_type_code_1 AS vehicle_type_code1, vehicle_type_code_2 AS vehicle_type_code2),
       CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN crash_date + try_cast(crash_time || ':00' AS TIME) END AS crash_timestamp
FROM parsed
