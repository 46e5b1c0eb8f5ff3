-- Each borough's worst streets, until they hold half of its casualties.
-- uses: identified_export
WITH streets AS (
    SELECT borough, tidy_on AS street, count(*) AS collisions,
           (sum(greatest(injured, 0)) + sum(greatest(killed, 0)))::BIGINT AS casualties
    FROM identified_export
    WHERE borough <> '0' AND tidy_on <> ''
    GROUP BY ALL
)
SELECT borough, street, (row_number() OVER worst_first)::INT AS rank, collisions, casualties,
       sum(casualties) OVER worst_first / sum(casualties) OVER whole AS running_share
FROM streets
WINDOW whole AS (PARTITION BY borough), worst_first AS (PARTITION BY borough ORDER BY casualties DESC, street)
QUALIFY 2 * (sum(casualties) OVER worst_first - casualties) < sum(casualties) OVER whole
