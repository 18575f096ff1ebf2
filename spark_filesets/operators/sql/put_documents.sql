-- One file per document whose source and language each make one sound segment.
WITH written AS (
    SELECT doc_id, source || '/' || lang || '/' || doc_id || '.txt' AS key, strlen(text) AS size, sha256(text) AS sha256
    FROM documents
    WHERE text IS NOT NULL AND source NOT IN ('', '.', '..') AND lang NOT IN ('', '.', '..')
      AND strlen(source) <= 255 AND strlen(lang) <= 255 AND NOT regexp_matches(source || lang, '[/\x00]')
)
SELECT doc_id, if(key IS NULL, 'rejected', 'done') AS status, key, size, sha256 FROM documents LEFT JOIN written USING (doc_id)
