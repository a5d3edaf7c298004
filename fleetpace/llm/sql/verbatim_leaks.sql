-- The benchmark items that each document quotes without any edit.
SELECT doc_id, count(item_id) > 0, coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), [])
FROM (SELECT doc_id, regexp_replace(text, '\s+', ' ', 'g') AS text FROM documents)
LEFT JOIN (SELECT item_id, regexp_replace(text, '\s+', ' ', 'g') AS item FROM benchmark) ON contains(text, item)
GROUP BY doc_id
