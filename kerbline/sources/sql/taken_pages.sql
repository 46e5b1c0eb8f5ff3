-- Each pull's pages through its first empty one, with the pull's status.
-- uses: good_responses
WITH pages AS (
    SELECT *
    FROM good_responses
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), placed AS (
    SELECT *,
           min(page_offset) FILTER (len(objects) = 0) OVER (PARTITION BY pull_id) AS end_offset,
           lag(page_offset + page_limit, 1, 0) OVER (PARTITION BY pull_id ORDER BY page_offset) AS expected
    FROM pages
)
SELECT pull_id, page_offset, objects,
       CASE WHEN end_offset IS NULL THEN 'unfinished'
            WHEN bool_and(page_offset = expected) OVER (PARTITION BY pull_id) THEN 'complete'
            ELSE 'gap' END AS status
FROM placed
WHERE end_offset IS NULL OR page_offset <= end_offset
