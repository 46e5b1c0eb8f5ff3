-- Each pull's responses, pages, records and status.
-- uses: good_responses, taken_pages
WITH asked AS (
    SELECT pull_id, count(*) AS responses,
           count(*) FILTER (response_id NOT IN (SELECT response_id FROM good_responses)) AS bad_responses
    FROM feed_pages
    GROUP BY ALL
)
SELECT pull_id, responses, bad_responses, count(page_offset) AS pages,
       coalesce(sum(len(objects)), 0)::BIGINT AS records, coalesce(status, 'unfinished') AS status
FROM asked LEFT JOIN taken_pages USING (pull_id)
GROUP BY ALL
