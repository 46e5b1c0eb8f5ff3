-- Every export row with its labels.
-- uses: labelled_export
SELECT collision_id, outcome, cohort, speeding_related, coalesce(borough, 'Unknown') AS borough, located,
       on_street_name IS NOT NULL AND cross_street_name IS NOT NULL AS at_intersection
FROM labelled_export
