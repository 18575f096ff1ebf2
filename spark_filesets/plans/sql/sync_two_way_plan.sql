-- What each side must do about the other's changes since both were last equal.
WITH sides AS (
    SELECT 'src' AS side, * FROM src_manifest
    UNION ALL SELECT 'dst', * FROM dst_manifest
    UNION ALL SELECT 'base', * FROM base_manifest
), agreements AS (
    SELECT key, list(a.side || '=' || b.side) AS agreed
    FROM sides a JOIN sides b USING (key)
    WHERE a.size IS NOT DISTINCT FROM b.size
      AND if(a.sha256 IS NULL OR b.sha256 IS NULL, a.mtime_ms = b.mtime_ms, a.sha256 = b.sha256)
    GROUP BY key
), compared AS (
    SELECT key, bool_or(side = 'src') AS in_src, bool_or(side = 'dst') AS in_dst, bool_or(side = 'base') AS in_base,
           max(size) FILTER (side = 'src') AS src_size, max(size) FILTER (side = 'dst') AS dst_size
    FROM sides GROUP BY key
), changes AS (
    SELECT *, (in_src OR in_base) AND NOT list_contains(agreed, 'src=base') AS src_changed,
           (in_dst OR in_base) AND NOT list_contains(agreed, 'dst=base') AS dst_changed
    FROM compared JOIN agreements USING (key)
    WHERE (in_src OR in_dst) AND NOT list_contains(agreed, 'src=dst')
)
SELECT key, CASE WHEN src_changed AND NOT dst_changed THEN if(in_src, 'copy_to_dst', 'delete_in_dst')
                 WHEN dst_changed AND NOT src_changed THEN if(in_dst, 'copy_to_src', 'delete_in_src')
                 ELSE 'conflict' END AS action,
       src_size, dst_size
FROM changes
