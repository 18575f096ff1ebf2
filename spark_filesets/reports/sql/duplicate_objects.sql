-- Every copy of a content but its oldest.
SELECT key, size, sha256, first_value(key) OVER (PARTITION BY sha256, size ORDER BY mtime_ms, key) AS keeper,
       count(*) OVER (PARTITION BY sha256, size) AS n_copies
FROM src_manifest WHERE sha256 IS NOT NULL AND size > 0
QUALIFY key <> keeper
