-- A new key in a date folder for every object.
WITH named AS (
    SELECT key, strftime(epoch_ms(mtime_ms), '%Y-%m-%d') AS day, string_split(key, '/')[-1] AS name FROM src_manifest
)
SELECT key, row_number() OVER (PARTITION BY day, name ORDER BY key) AS seq, day || '/' || seq || '-' || name AS dst_key
FROM named
