-- A prefix's bytes between consecutive changes and midnights, weighted by how long they lasted.
WITH counted AS (
    SELECT key, event_ms, event_id, if(op = 'put', coalesce(e.size, 0), 0) AS size, coalesce(m.size, 0) AS listed
    FROM (SELECT DISTINCT * FROM change_feed) e LEFT JOIN src_manifest m USING (key)
    WHERE op IN ('put', 'delete') AND (mtime_ms IS NULL OR mtime_ms < event_ms)
), steps AS (
    SELECT regexp_extract(key, '^[^/]*/') AS prefix, greatest(event_ms, 1719792000000) AS ms,
           size - coalesce(lag(size) OVER (PARTITION BY key ORDER BY event_ms, event_id), listed) AS step
    FROM counted
    UNION ALL SELECT regexp_extract(key, '^[^/]*/'), 1719792000000, size FROM src_manifest
), midnights AS (
    SELECT prefix, unnest(generate_series(1719792000000, (SELECT max(ms) FROM steps), 86400000)) AS ms, 0 AS step
    FROM (SELECT DISTINCT prefix FROM steps)
), levels AS (
    SELECT prefix, ms, sum(sum(step)) OVER w AS level, coalesce(lead(ms) OVER w, (ms // 86400000 + 1) * 86400000) - ms AS lasts
    FROM (FROM steps UNION ALL FROM midnights) GROUP BY prefix, ms WINDOW w AS (PARTITION BY prefix ORDER BY ms)
)
SELECT prefix, DATE '1970-01-01' + (ms // 86400000)::INTEGER AS day, sum(level * lasts)::DOUBLE / 86400000 AS mean_bytes,
       max(level)::BIGINT AS peak_bytes, arg_max(level, ms)::BIGINT AS end_bytes
FROM levels GROUP BY ALL
