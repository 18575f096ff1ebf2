-- Mid-sized node logs and compressed logs of a time range, without debug output.
SELECT key, size, mtime_ms, sha256
FROM src_manifest
WHERE starts_with(key, 'logs')
  AND (regexp_full_match(string_split(key, '/')[-1], '(?s)node-0.\.log') OR ends_with(key, '.gz'))
  AND NOT contains('/' || key, '/debug/')
  AND size BETWEEN 1000 AND 100000000
  AND mtime_ms >= 1640995200000 AND mtime_ms < 1719705600000
