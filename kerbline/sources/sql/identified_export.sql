-- The labelled export rows that have an id.
-- uses: labelled_export
SELECT * FROM labelled_export WHERE collision_id IS NOT NULL
