-- Collisions and severe collisions per unordered pair of known vehicle types.
-- uses: identified_export
WITH slots AS MATERIALIZED (
    SELECT row_no, outcome, unnest([1, 2, 3, 4, 5]) AS slot, nullif(unnest(vehicle_types), 'UNKNOWN') AS type
    FROM (SELECT *, row_number() OVER () AS row_no FROM identified_export)
), pairs AS (
    SELECT DISTINCT row_no, outcome, a.type AS type_a, b.type AS type_b
    FROM slots AS a JOIN slots AS b USING (row_no, outcome)
    WHERE a.slot <> b.slot AND a.type <= b.type
)
SELECT type_a, type_b, count(*) AS collisions,
       count(*) FILTER (outcome = 'Fatality') AS fatal,
       count(*) FILTER (outcome = 'Serious Injury') AS injury,
       (fatal + injury) / collisions AS severe_share
FROM pairs
GROUP BY type_a, type_b
