-- Known boroughs ranked by persons killed where both coordinates are given.
-- uses: typed_export
SELECT borough, sum(number_of_persons_killed)::BIGINT AS fatalities,
       (row_number() OVER (ORDER BY fatalities DESC, borough))::INT AS rank
FROM typed_export
WHERE number_of_persons_killed > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL AND borough <> 'Unknown'
GROUP BY borough
