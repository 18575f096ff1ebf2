-- Objects whose key is a directory on the other side.
WITH objects AS (SELECT 'src' AS side, * FROM src_manifest UNION ALL SELECT 'dst', * FROM dst_manifest),
one_sided AS (FROM objects QUALIFY count(*) OVER (PARTITION BY key) = 1)
SELECT f.side AS file_side, f.key, f.size, count(*) AS n_below, sum(b.size)::BIGINT AS bytes_below, min(b.key) AS first_below
FROM one_sided f JOIN one_sided b ON b.side <> f.side AND starts_with(b.key, f.key || '/')
GROUP BY ALL
