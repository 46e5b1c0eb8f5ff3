-- The size and total of each of the seven analyses of the CSV records.
-- uses: scanned_export as crash_export, reports/hotspot_report, reports/outcome_counts
-- uses: reports/severe_vehicle_rankings, reports/cohort_casualties, reports/fatalities_by_borough
-- uses: reports/speeding_fatalities, reports/factor_rankings
WITH summaries (analysis, result_rows, total) AS (
    SELECT 'hotspot_report', count(*), sum(collisions) FROM hotspot_report
    UNION ALL SELECT 'outcome_counts', count(*), sum(collisions) FROM outcome_counts
    UNION ALL SELECT 'severe_vehicle_rankings', count(*), sum(mentions) FROM severe_vehicle_rankings
    UNION ALL SELECT 'cohort_casualties', count(*), sum(injuries) FROM cohort_casualties
    UNION ALL SELECT 'fatalities_by_borough', count(*), sum(fatalities) FROM fatalities_by_borough
    UNION ALL SELECT 'speeding_fatalities', count(*), sum(accidents) FROM speeding_fatalities
    UNION ALL SELECT 'factor_rankings', count(*), sum(mentions) FROM factor_rankings
)
SELECT analysis, result_rows, coalesce(total, 0)::BIGINT AS total FROM summaries
