-- The state of every directory of numbered part files.
WITH parts AS (
    SELECT regexp_extract(key, '(?s)^.*/') AS directory, size, mtime_ms,
           try_cast(regexp_extract(string_split(key, '/')[-1], '^part-([0-9]{5})', 1) AS BIGINT) AS number
    FROM src_manifest
), outputs AS (
    SELECT directory, count(*) AS n_parts, sum(size)::BIGINT AS n_bytes, max(mtime_ms) AS written_ms,
           max(number) + 1 - count(DISTINCT number) AS n_gaps
    FROM parts WHERE number IS NOT NULL GROUP BY directory
)
SELECT directory, n_parts, n_bytes, n_gaps,
       CASE WHEN marker.key IS NULL THEN 'no_marker' WHEN written_ms > marker.mtime_ms THEN 'stale_marker'
            WHEN n_gaps > 0 THEN 'gaps' ELSE 'complete' END AS state
FROM outputs LEFT JOIN src_manifest marker ON marker.key = directory || '_SUCCESS'
