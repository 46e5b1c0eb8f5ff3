-- Timely reports per borough in each seven-day window.
-- uses: typed_feed
SELECT window_start, coalesce(borough, 'Unknown') AS borough, count(*) AS reports,
       sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM (SELECT *, crash_date - unnest(range(7))::INT AS window_start FROM typed_feed)
WHERE id_text IS NOT NULL AND delivered_at BETWEEN crash_timestamp AND crash_timestamp + INTERVAL 720 HOUR
GROUP BY ALL
