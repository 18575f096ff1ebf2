-- Objects and bytes per action of a mirror by checksum, per top-level prefix and overall.
WITH plan AS (
    SELECT regexp_extract(key, '^[^/]*/') AS top, coalesce(s.size, d.size) AS size,
           CASE WHEN d.size IS NULL THEN 'create' WHEN s.size IS NULL THEN 'delete' WHEN s.size <> d.size THEN 'update'
                WHEN s.sha256 = d.sha256 THEN 'skip' WHEN s.sha256 <> d.sha256 THEN 'update' ELSE 'error' END AS action
    FROM src_manifest s FULL JOIN dst_manifest d USING (key)
)
SELECT coalesce(top, '*') AS prefix, action, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes
FROM plan GROUP BY GROUPING SETS ((top, action), (action))
