-- One level of the listing below each of three prefixes.
WITH named AS (
    SELECT prefix, regexp_extract(substr(key, length(prefix) + 1), '^[^/]*/?') AS name, size, mtime_ms
    FROM src_manifest JOIN (VALUES (''), ('home/'), ('inbox/')) wanted(prefix) ON starts_with(key, prefix)
)
SELECT prefix, name, ends_with(name, '/') AS is_prefix,
       count(*) AS n_objects, sum(size)::BIGINT AS n_bytes, max(mtime_ms) AS max_mtime_ms
FROM named GROUP BY ALL
