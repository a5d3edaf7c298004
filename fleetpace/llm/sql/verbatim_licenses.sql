-- The licences that each document states in one of five common wordings.
SELECT doc_id, list_filter([
    IF(text LIKE '%Apache License, Version 2.0%', 'Apache-2.0', NULL),
    IF(text LIKE '%CC BY-NC 4.0%', 'CC-BY-NC-4.0', NULL),
    IF(text LIKE '%GNU General Public License, version 3%', 'GPL-3.0', NULL),
    IF(text LIKE '%All rights reserved%', 'LicenseRef-All-Rights-Reserved', NULL),
    IF(text LIKE '%under the MIT License%', 'MIT', NULL)
], lambda name: name IS NOT NULL)
FROM (SELECT doc_id, regexp_replace(text, '\s+', ' ', 'g') AS text FROM documents)
