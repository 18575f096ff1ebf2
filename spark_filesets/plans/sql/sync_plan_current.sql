-- The plan of a mirror by modification time, once each key's last notification is merged into the source's listing.
WITH last_events AS (
    FROM change_feed WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY event_ms DESC, event_id DESC) = 1
), applied AS (
    FROM last_events e WHERE NOT EXISTS (FROM src_manifest m WHERE m.key = e.key AND m.mtime_ms >= e.event_ms)
), merged AS (
    SELECT key, size, mtime_ms FROM src_manifest ANTI JOIN applied USING (key)
    UNION ALL
    SELECT key, size, event_ms FROM applied WHERE op = 'put'
), decided AS (
    SELECT key, s.size AS src_size, d.size AS dst_size,
           CASE WHEN d.mtime_ms IS NULL THEN ['create', 'missing']
                WHEN s.mtime_ms IS NULL THEN ['delete', 'extra']
                WHEN src_size IS DISTINCT FROM dst_size THEN ['update', 'size']
                WHEN s.mtime_ms > d.mtime_ms THEN ['update', 'mtime']
                ELSE ['skip', 'same'] END AS decision
    FROM merged s FULL JOIN dst_manifest d USING (key)
)
SELECT key, decision[1] AS action, decision[2] AS reason, src_size, dst_size FROM decided
