-- The item sets contained in at least 1 in 200 collisions with casualties.
-- uses: identified_export
WITH baskets AS (
    SELECT list_sort(list_distinct(
               ['factor=' || item FOR item IN factors IF item NOT IN ('', 'Unspecified')]
               || ['vehicle=' || item FOR item IN vehicle_types IF item <> 'UNKNOWN']
           )) AS basket,
           count(*) OVER () AS total
    FROM identified_export
    WHERE injured > 0 OR killed > 0
), subsets AS (
    SELECT total, list_filter(basket, lambda item, position: (mask >> (position - 1)) & 1 = 1) AS members
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
)
SELECT array_to_string(members, ' | ') AS items, len(members)::INT AS item_count,
       count(*) AS collisions, count(*) / total AS support
FROM subsets
GROUP BY members, total
HAVING count(*) * 200 >= total
