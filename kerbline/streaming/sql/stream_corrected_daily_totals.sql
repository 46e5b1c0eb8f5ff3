-- Totals per date and borough over each collision's newest delivery.
-- uses: latest_feed
SELECT crash_date, coalesce(borough, 'Unknown') AS borough, count(*) AS collisions,
       sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM latest_feed
GROUP BY ALL
