-- Rows whose borough is not the one that nine in ten rows of their postal area name.
-- uses: identified_export
WITH tidied AS (
    SELECT collision_id, zip_code, borough, upper(regexp_replace(trim(borough, ' '), ' +', ' ', 'g')) AS name
    FROM identified_export
), named AS (
    SELECT *, count(*) OVER (PARTITION BY zip_code, name) AS tally
    FROM tidied
    WHERE regexp_full_match(zip_code, '[0-9]{5}') AND name NOT IN ('', '0', 'UNKNOWN')
)
SELECT collision_id, zip_code, borough, max_by(name, tally) OVER area AS expected_borough,
       max(tally) OVER area / count(*) OVER area AS vote_share
FROM named
WINDOW area AS (PARTITION BY zip_code)
QUALIFY count(*) OVER area >= 20 AND vote_share >= 0.9 AND name <> expected_borough
