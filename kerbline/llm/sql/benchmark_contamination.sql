-- The words of each document that lie in a window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), numbered AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM numbered
), windows AS (
    SELECT item_id, phrase FROM ahead WHERE doc_id IS NULL AND (len(phrase) = 10 OR place = 1)
), stretches AS (
    SELECT doc_id, place, phrase[:size] AS phrase
    FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
