-- The changes of real runs that were never done or skipped.
WITH open AS (
    SELECT DISTINCT * FROM transfer_log
    ANTI JOIN (FROM transfer_log WHERE status IN ('done', 'skipped')) USING (run_id, op, key)
    WHERE status IN ('failed', 'planned') AND run_id NOT IN (SELECT run_id FROM transfer_runs WHERE dry_run)
)
SELECT run_id, op, key, status AS outcome,
       count(*) FILTER (status = 'failed') OVER (PARTITION BY run_id, op, key) AS n_failures, dst_key, bytes, error
FROM open
QUALIFY row_number() OVER (PARTITION BY run_id, op, key ORDER BY status, started_ms DESC, entry_id DESC) = 1
