-- Each side's last word on every key, where a listing wins against changes of the same instant.
WITH words AS (
    SELECT 'src' AS side, key, mtime_ms AS ms, true AS listed, 0 AS id, true AS live, size FROM src_manifest
    UNION ALL SELECT 'dst', key, mtime_ms, true, 0, true, size FROM dst_manifest
    UNION ALL SELECT 'src', key, event_ms, false, event_id, op = 'put', size FROM change_feed WHERE op IN ('put', 'delete')
    UNION ALL
    SELECT 'dst', key, started_ms, false, entry_id, op = 'copy', bytes FROM transfer_log
    WHERE op IN ('copy', 'delete') AND status = 'done'
      AND run_id IN (SELECT run_id FROM transfer_runs WHERE verb = 'sync' AND NOT dry_run)
), objects AS (
    FROM words QUALIFY row_number() OVER (PARTITION BY side, key ORDER BY ms DESC, listed DESC, id DESC) = 1 AND live
)
SELECT key, CASE WHEN d.ms IS NULL THEN 'missing' WHEN s.ms IS NULL THEN 'extra' ELSE 'stale' END AS verdict,
       s.size AS src_size, s.ms AS src_ms, d.size AS dst_size, d.ms AS dst_ms
FROM (FROM objects WHERE side = 'src') s FULL JOIN (FROM objects WHERE side = 'dst') d USING (key)
WHERE s.ms IS NULL OR d.ms IS NULL OR s.ms > d.ms OR s.size <> d.size
