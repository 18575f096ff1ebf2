-- Pending copies dealt back and forth over 64 workers, the costliest first.
WITH pending AS (
    SELECT s.* FROM src_manifest s LEFT JOIN dst_manifest d USING (key)
    WHERE d.size IS NULL OR d.size <> s.size OR d.mtime_ms < s.mtime_ms
), dealt AS (
    SELECT key, size, row_number() OVER (ORDER BY size DESC, key) - 1 AS place FROM pending
)
SELECT key, size + 1048576 AS cost, if(place // 64 % 2 = 0, place % 64, 63 - place % 64) AS worker FROM dealt
