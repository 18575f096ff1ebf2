-- Totals below every directory.
WITH below AS (
    SELECT *, unnest([''] || [substr(key, 1, i) FOR i IN range(1, length(key) + 1) IF substr(key, i, 1) = '/']) AS directory
    FROM src_manifest
), children AS (
    SELECT *, regexp_extract(substr(key, length(directory) + 1), '^[^/]*/') AS child FROM below
)
SELECT directory, len(string_split(directory, '/')) - 1 AS depth, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes,
       max(mtime_ms) AS max_mtime_ms, count(*) FILTER (child = '') AS n_direct, count(DISTINCT nullif(child, '')) AS n_subdirs
FROM children GROUP BY directory
