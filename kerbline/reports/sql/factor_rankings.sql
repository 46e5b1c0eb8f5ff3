-- The five most mentioned factors of all rows, and the ten of rows with an id.
-- uses: labelled_export
WITH slots AS (
    SELECT collision_id, unnest(factors) AS factor FROM labelled_export
), members AS (
    SELECT 'raw' AS ranking, factor FROM slots WHERE factor NOT IN ('', 'Unspecified')
    UNION ALL
    SELECT 'cleaned', factor FROM slots WHERE factor <> 'Unspecified' AND collision_id IS NOT NULL
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, factor))::INT AS rank,
       factor, count(*) AS mentions
FROM members
GROUP BY ranking, factor
QUALIFY rank <= CASE ranking WHEN 'raw' THEN 5 ELSE 10 END
