-- Every feed row with its values read, or null where they are unreadable.
WITH parsed AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'number_of_%' AND name NOT LIKE '%itude'
                                AND name NOT IN ('collision_id', 'crash_date', 'location')),
           collision_id AS id_text,
           try_cast(regexp_extract(collision_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS collision_id,
           try_cast(regexp_extract(COLUMNS('^number_of_.*'), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS "\0",
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS('^l.*itude$'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE), 'inf'), '-inf') AS "\0",
           CASE WHEN regexp_matches(crash_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND left(crash_date, 4) <> '0000'
                THEN try_cast(left(crash_date, 10) AS DATE) END AS crash_date,
           json_merge_patch('{}', to_json(location))::VARCHAR AS location
    FROM crash_feed
)
SELECT *,
       CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN crash_date + try_cast(crash_time || ':00' AS TIME) END AS crash_timestamp,
       coalesce(number_of_persons_injured, 0) AS injured,
       coalesce(number_of_persons_killed, 0) AS killed
FROM parsed
