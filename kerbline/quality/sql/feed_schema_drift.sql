-- How many of each month's objects carry each key.
-- uses: good_responses
WITH records AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month_start, unnest(objects) AS record
    FROM good_responses
), fields AS (
    SELECT month_start, total, unnest(list_distinct(json_keys(record))) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY month_start) AS total FROM records)
)
SELECT month_start, field, count(*) AS records, count(*) / any_value(total) AS share,
       field IN (SELECT column_name FROM (DESCRIBE crash_feed) WHERE column_name NOT LIKE 'deliver%') AS known
FROM fields
GROUP BY month_start, field
