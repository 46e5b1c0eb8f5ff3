-- Collisions per outcome under each rule.
-- uses: labelled_export
WITH outcomes AS (
    SELECT 'any_casualty' AS rule, outcome FROM labelled_export
    UNION ALL
    SELECT rule,
           CASE WHEN number_of_persons_killed > 0 THEN 'Fatality'
                WHEN number_of_persons_killed = 0 AND hurt > 0 THEN 'Serious Injury'
                ELSE 'Minor Damage' END
    FROM (SELECT number_of_persons_killed, unnest(['persons', 'any_injury']) AS rule,
                 unnest([number_of_persons_injured, list_max(injured_counts)]) AS hurt
          FROM labelled_export)
)
SELECT rule, outcome, count(*) AS collisions FROM outcomes GROUP BY ALL
