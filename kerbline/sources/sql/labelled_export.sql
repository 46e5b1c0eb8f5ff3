-- Every typed export row with the labels that the reports group by.
-- uses: typed_export
WITH listed AS (
    SELECT *,
           [UNPACK(COLUMNS('^number_of_.*_injured$'))] AS injured_counts,
           [UNPACK(COLUMNS('^number_of_.*_killed$'))] AS killed_counts,
           [UNPACK(COLUMNS('^number_of_(pedestrians|cyclist)_'))] AS vulnerable_counts,
           [UNPACK(COLUMNS('^contributing_factor'))] AS factors,
           [UNPACK(COLUMNS('^vehicle_type_code'))] AS vehicle_types
    FROM typed_export
)
SELECT *,
       coalesce(number_of_persons_injured, 0) AS injured,
       coalesce(number_of_persons_killed, 0) AS killed,
       CASE WHEN list_max(killed_counts) > 0 THEN 'Fatality'
            WHEN list_max(injured_counts) > 0 AND killed_counts = [0, 0, 0, 0] THEN 'Serious Injury'
            ELSE 'Minor Damage' END AS outcome,
       CASE WHEN list_max(vulnerable_counts) > 0 THEN 'pedestrian_or_cyclist'
            WHEN vulnerable_counts = [0, 0, 0, 0] THEN 'vehicle_only' END AS cohort,
       CASE WHEN hour(crash_timestamp) <= 5 THEN 'Late Night'
            WHEN hour(crash_timestamp) <= 11 THEN 'Morning'
            WHEN hour(crash_timestamp) <= 16 THEN 'Afternoon'
            WHEN hour(crash_timestamp) <= 20 THEN 'Evening'
            ELSE 'Night' END AS time_of_day,
       list_contains(factors, 'Unsafe Speed')::INT AS speeding_related,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL
                AND NOT (latitude = 0 AND longitude = 0), false) AS located,
       located AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS valid_point,
       upper(regexp_replace(trim(on_street_name, ' '), ' +', ' ', 'g')) AS tidy_on,
       upper(regexp_replace(trim(cross_street_name, ' '), ' +', ' ', 'g')) AS tidy_cross
FROM listed
