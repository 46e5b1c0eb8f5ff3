-- Deaths and accidents with and without speeding.
-- uses: labelled_export
SELECT speeding_related, sum(number_of_persons_killed)::BIGINT AS fatalities,
       count(collision_id) AS accidents, fatalities / nullif(accidents, 0) AS fatality_rate
FROM labelled_export
GROUP BY speeding_related
