WITH contents AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
windows AS (
    SELECT doc_id, position, content[position:position + 99] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS position FROM contents)
),
repeats AS (
    SELECT doc_id, position, hex(ahead[1:1]) AS byte,
           octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, position) > 1 AS later
    FROM windows
),
bytes AS (
    SELECT *, bool_or(later) OVER (in_order ROWS 99 PRECEDING) AS removed,
           bool_or(later) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, count(position) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM contents) LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
