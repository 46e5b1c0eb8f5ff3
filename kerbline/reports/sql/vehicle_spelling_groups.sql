-- Tidied spellings with the most mentioned one that each reaches through single edits.
-- uses: identified_export
WITH RECURSIVE spellings AS (
    SELECT upper(regexp_replace(trim(written, ' '), ' +', ' ', 'g')) AS spelling, count(*) AS mentions
    FROM (SELECT unnest(vehicle_types) AS written FROM identified_export)
    WHERE spelling <> ''
    GROUP BY ALL
), shortened AS (
    SELECT spelling, position, left(spelling, position - 1) || substr(spelling, position + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS position FROM spellings)
    WHERE length(spelling) BETWEEN 5 AND 40
), links AS (
    SELECT a.spelling AS here, b.spelling AS there
    FROM shortened AS a JOIN shortened AS b USING (position, rest)
    UNION
    SELECT unnest([a.spelling, b.spelling]), unnest([b.spelling, a.spelling])
    FROM shortened AS a JOIN shortened AS b ON a.rest = b.spelling
), reached AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION
    SELECT spelling, there FROM reached JOIN links ON here = member
)
SELECT own.spelling, own.mentions,
       first(other.spelling ORDER BY other.mentions DESC, other.spelling) AS canonical,
       sum(other.mentions)::BIGINT AS group_mentions
FROM spellings AS own JOIN reached USING (spelling) JOIN spellings AS other ON other.spelling = member
GROUP BY ALL
