-- Each source's words, target and rounded target, provided that no source reaches its cap.
SELECT source, words::BIGINT, sum(words) OVER () * weight / sum(weight) OVER () AS target, round(target)::BIGINT
FROM (
    SELECT source, sum(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))) AS words,
           (row_number() OVER (ORDER BY source) - 1) % 3 + 1 AS weight
    FROM documents GROUP BY source
)
