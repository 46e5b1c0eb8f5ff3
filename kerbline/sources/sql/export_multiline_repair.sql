-- The fields of each export record, whose lines run until its quotes are balanced.
WITH counted AS (
    SELECT *,
           coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER earlier, 0) AS quotes
    FROM export_lines
    WHERE line_no > 1
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *,
           max(line_no) FILTER (quotes % 2 = 0) OVER (PARTITION BY file_id ORDER BY line_no) AS first_line_no
    FROM counted
), records AS (
    SELECT file_id, first_line_no, count(*)::INT AS line_count,
           string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM numbered
    GROUP BY ALL
), split AS (
    SELECT *,
           [nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"?')
                        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM records
    WHERE text <> ''
)
SELECT file_id, first_line_no, line_count,
       fields[1] AS crash_date,
       fields[2] AS crash_time,
       fields[3] AS borough,
       fields[4] AS zip_code,
       fields[5] AS latitude,
       fields[6] AS longitude,
       fields[7] AS location,
       fields[8] AS on_street_name,
       fields[9] AS cross_street_name,
       fields[10] AS off_street_name,
       fields[11] AS number_of_persons_injured,
       fields[12] AS number_of_persons_killed,
       fields[13] AS number_of_pedestrians_injured,
       fields[14] AS number_of_pedestrians_killed,
       fields[15] AS number_of_cyclist_injured,
       fields[16] AS number_of_cyclist_killed,
       fields[17] AS number_of_motorist_injured,
       fields[18] AS number_of_motorist_killed,
       fields[19] AS contributing_factor_vehicle_1,
       fields[20] AS contributing_factor_vehicle_2,
       fields[21] AS contributing_factor_vehicle_3,
       fields[22] AS contributing_factor_vehicle_4,
       fields[23] AS contributing_factor_vehicle_5,
       fields[24] AS collision_id,
       fields[25] AS vehicle_type_code_1,
       fields[26] AS vehicle_type_code_2,
       fields[27] AS vehicle_type_code_3,
       fields[28] AS vehicle_type_code_4,
       fields[29] AS vehicle_type_code_5
FROM split
