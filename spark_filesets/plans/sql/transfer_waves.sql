-- Pending copies, newest first, in waves of 10 GiB.
WITH pending AS (
    SELECT s.* FROM src_manifest s LEFT JOIN dst_manifest d USING (key)
    WHERE d.size IS NULL OR d.size <> s.size OR d.mtime_ms < s.mtime_ms
)
SELECT key, size, (sum(size) OVER (ORDER BY mtime_ms DESC, key) - size)::BIGINT AS bytes_before,
       bytes_before // 10737418240 AS wave
FROM pending
