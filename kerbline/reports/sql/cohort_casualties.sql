-- Collisions, injuries and deaths of the two road-user cohorts.
-- uses: labelled_export
SELECT cohort, count(outcome) AS collisions,
       sum(number_of_persons_injured)::BIGINT AS injuries, sum(number_of_persons_killed)::BIGINT AS fatalities
FROM (SELECT unnest(['pedestrian_or_cyclist', 'vehicle_only']) AS cohort)
LEFT JOIN labelled_export USING (cohort)
GROUP BY ALL
