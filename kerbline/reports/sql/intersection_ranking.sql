-- The 100 unordered pairs of tidied street names with the most collisions.
-- uses: identified_export
SELECT least(tidy_on, tidy_cross) AS street_a, greatest(tidy_on, tidy_cross) AS street_b,
       (row_number() OVER (ORDER BY count(*) DESC, street_a, street_b))::INT AS rank,
       count(*) AS collisions, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed,
       count(DISTINCT (on_street_name, cross_street_name)) AS spellings
FROM identified_export
WHERE tidy_on <> '' AND tidy_cross <> '' AND tidy_on <> tidy_cross
GROUP BY street_a, street_b
QUALIFY rank <= 100
