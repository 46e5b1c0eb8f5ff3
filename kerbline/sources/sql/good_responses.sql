-- The responses with status 200 whose body is a JSON array of objects, with those objects.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   THEN json_extract(body, '$[*]') END AS objects
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM feed_pages)
    WHERE status_code = 200
)
SELECT * EXCLUDE (body)
FROM parsed
WHERE len(list_filter(objects, lambda item: json_type(item) = 'OBJECT')) = len(objects)
