-- The number of words in the corpus, and their log-likelihood by word frequencies alone.
SELECT sum(n)::BIGINT, sum(n * ln(n)) - sum(n) * ln(sum(n))
FROM (
    SELECT count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+')) AS word FROM documents)
    GROUP BY word
)
