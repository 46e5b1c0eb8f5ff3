-- Nulls, blanks, variety, length and the commonest value of each text column.
WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (collision_id, latitude, longitude) FROM crash_export)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count,
       max(strlen(value))::INT AS max_bytes,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE crash_export) LEFT JOIN counted USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY ALL
