WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT target, origin FROM reachable JOIN links ON source = doc_id WHERE origin < target
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
