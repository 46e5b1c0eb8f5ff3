-- The ten most mentioned vehicle types of severe collisions, overall and per outcome.
-- uses: labelled_export
WITH counted AS (
    SELECT outcome, vehicle_type, count(*) AS mentions
    FROM (SELECT outcome, unnest(vehicle_types) AS vehicle_type FROM labelled_export)
    WHERE outcome <> 'Minor Damage' AND vehicle_type <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT ranking, outcome, vehicle_type,
       (row_number() OVER (PARTITION BY ranking, CASE WHEN ranking = 'per_outcome' THEN outcome END
                           ORDER BY mentions DESC, vehicle_type, outcome))::INT AS rank,
       mentions
FROM (SELECT *, unnest(['overall', 'per_outcome']) AS ranking FROM counted)
QUALIFY rank <= 10
