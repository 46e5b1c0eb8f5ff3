-- The persons counts against the sums of the road-user counts, by year and harm.
-- uses: identified_export
WITH harms AS (
    SELECT year(crash_date)::INT AS year, unnest(['injured', 'killed']) AS harm,
           unnest([injured_counts, killed_counts]) AS counts
    FROM identified_export
), compared AS (
    SELECT *, CASE WHEN list_count(counts) = 4 AND list_min(counts) >= 0 THEN counts[1] END AS persons,
           list_sum(counts[2:]) AS road_users
    FROM harms
)
SELECT year, harm,
       count(*) FILTER (persons IS NULL) AS unusable,
       count(*) FILTER (persons = road_users) AS matching,
       count(*) FILTER (persons > road_users) AS persons_higher,
       count(*) FILTER (persons < road_users) AS persons_lower,
       coalesce(sum(persons), 0)::BIGINT AS persons_total,
       coalesce(sum(persons + road_users), 0)::BIGINT AS warehouse_total
FROM compared
GROUP BY ALL
