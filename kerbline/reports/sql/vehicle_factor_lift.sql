-- Mentions, share and lift of each vehicle type with the factor in its own slot.
-- uses: identified_export
WITH counted AS (
    SELECT vehicle_type, factor, count(*) AS mentions
    FROM (SELECT unnest(vehicle_types) AS vehicle_type, unnest(factors) AS factor FROM identified_export)
    WHERE vehicle_type <> 'UNKNOWN' AND factor NOT IN ('', 'Unspecified')
    GROUP BY ALL
)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY vehicle_type) AS share,
       share / (sum(mentions) OVER (PARTITION BY factor) / sum(mentions) OVER ()) AS lift
FROM counted
