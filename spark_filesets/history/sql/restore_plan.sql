-- The steps from the latest listing back to the last one on or before 5 June 2024.
WITH listed AS (
    FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY listed_on, key ORDER BY mtime_ms DESC, size DESC) = 1
), wanted AS (
    FROM listed WHERE listed_on = (SELECT max(listed_on) FROM listed WHERE listed_on <= DATE '2024-06-05')
), present AS (
    FROM listed WHERE listed_on = (SELECT max(listed_on) FROM listed) AND EXISTS (FROM wanted)
)
SELECT key, CASE WHEN p.size IS NULL THEN 'create' WHEN w.size IS NULL THEN 'delete' ELSE 'update' END AS action,
       w.size, w.mtime_ms,
       (SELECT max(listed_on) FROM listed l WHERE l.key = w.key AND l.size = w.size AND l.mtime_ms = w.mtime_ms) AS restore_from
FROM wanted w FULL JOIN present p USING (key)
WHERE w.size IS DISTINCT FROM p.size OR w.mtime_ms IS DISTINCT FROM p.mtime_ms
