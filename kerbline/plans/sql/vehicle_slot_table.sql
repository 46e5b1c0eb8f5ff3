-- Each slot that holds a vehicle type or a factor.
-- uses: labelled_export
SELECT *
FROM (SELECT collision_id, crash_date, unnest([1, 2, 3, 4, 5]) AS slot,
             unnest(vehicle_types) AS vehicle_type, unnest(factors) AS factor
      FROM labelled_export)
WHERE vehicle_type IS NOT NULL OR factor IS NOT NULL
