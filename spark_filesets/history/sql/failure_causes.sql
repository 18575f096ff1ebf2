-- Failed attempts per op and cause.
WITH failures AS (
    SELECT DISTINCT entry_id, run_id, op, key, started_ms,
           coalesce(nullif(translate(trim(split_part(error, ':', 1), ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS cause,
           EXISTS (FROM transfer_log d WHERE d.status = 'done' AND d.run_id = f.run_id AND d.op = f.op AND d.key = f.key)
               AS recovered
    FROM transfer_log f WHERE status = 'failed'
)
SELECT op, cause, count(*) AS n_attempts, count(DISTINCT run_id) AS n_runs, count(DISTINCT (run_id, key)) AS n_changes,
       count(DISTINCT (run_id, key)) FILTER (recovered) AS n_recovered, min(started_ms) AS first_ms, max(started_ms) AS last_ms
FROM failures GROUP BY ALL
