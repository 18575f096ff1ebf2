-- Replica objects that a mirror would destroy although the source has no copy of them.
SELECT d.key, if(s.size IS NULL, 'delete', 'update') AS action, d.size,
       if(d.sha256 IS NULL, 'unknown', 'lost') AS verdict, d.mtime_ms > s.mtime_ms AS dst_newer
FROM dst_manifest d LEFT JOIN src_manifest s USING (key)
WHERE (s.size IS NULL OR s.size <> d.size OR s.sha256 <> d.sha256)
  AND d.size > 0
  AND NOT EXISTS (FROM src_manifest o WHERE o.size = d.size AND o.sha256 = d.sha256)
