-- The first successful copy at or after each write.
WITH writes AS (SELECT DISTINCT event_id, key, event_ms FROM change_feed WHERE op = 'put'),
copies AS (FROM transfer_log WHERE op = 'copy' AND status = 'done')
SELECT event_id, w.key, entry_id, started_ms + coalesce(duration_ms, 0) - event_ms AS lag_ms
FROM writes w LEFT JOIN copies c ON c.key = w.key AND c.started_ms >= w.event_ms
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY started_ms, entry_id) = 1
