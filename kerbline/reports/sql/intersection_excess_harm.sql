-- The 100 intersections with the most harmful collisions beyond the usual share, after shrinkage.
-- uses: identified_export
WITH totals AS (
    SELECT least(tidy_on, tidy_cross) AS street_a, greatest(tidy_on, tidy_cross) AS street_b,
           count(*) AS collisions, count(*) FILTER (injured > 0 OR killed > 0) AS harmful
    FROM identified_export
    WHERE tidy_on <> '' AND tidy_cross <> '' AND tidy_on <> tidy_cross
    GROUP BY ALL
), rated AS (
    SELECT * EXCLUDE (usual), (harmful + 25 * usual) / (collisions + 25) AS harm_rate,
           (harm_rate - usual) * collisions AS excess
    FROM (SELECT *, sum(harmful) OVER () / sum(collisions) OVER () AS usual FROM totals)
)
SELECT *, (row_number() OVER (ORDER BY excess DESC, street_a, street_b))::INT AS rank
FROM rated
WHERE excess > 0
QUALIFY rank <= 100
