-- The intersections in any year's top ten, with their years and longest run.
-- uses: identified_export
WITH listed AS (
    SELECT least(tidy_on, tidy_cross) AS street_a, greatest(tidy_on, tidy_cross) AS street_b,
           year(crash_date) AS year,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, street_a, street_b) AS rank
    FROM identified_export
    WHERE tidy_on <> '' AND tidy_cross <> '' AND tidy_on <> tidy_cross AND crash_date IS NOT NULL
    GROUP BY street_a, street_b, year
    QUALIFY rank <= 10
), runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY street_a, street_b ORDER BY year) AS run FROM listed
)
SELECT street_a, street_b, count(*)::INT AS years_listed, min(year)::INT AS first_year,
       max(year)::INT AS last_year, min(rank)::INT AS best_rank,
       list_max(map_values(histogram(run)))::INT AS longest_streak
FROM runs
GROUP BY ALL
