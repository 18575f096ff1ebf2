-- For each source-only key, the replica-only key with the same content and place, if any.
WITH wanted AS (
    SELECT *, row_number() OVER (PARTITION BY sha256, size ORDER BY key) AS place
    FROM src_manifest ANTI JOIN dst_manifest USING (key)
), spare AS (
    SELECT *, row_number() OVER (PARTITION BY sha256, size ORDER BY key) AS place
    FROM dst_manifest ANTI JOIN src_manifest USING (key) WHERE size > 0
)
SELECT w.key, w.size, if(s.key IS NULL, 'copy', 'move') AS op, s.key AS from_key
FROM wanted w LEFT JOIN spare s USING (sha256, size, place)
