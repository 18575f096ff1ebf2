-- Each run's changes counted by their outcome.
WITH changes AS (
    SELECT run_id, bool_or(status = 'failed') AS ever_failed, max(bytes) FILTER (status = 'done') AS bytes,
           CASE WHEN bool_or(status = 'done') THEN 'done' WHEN bool_or(status = 'skipped') THEN 'skipped'
                WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(status = 'planned') THEN 'planned' END AS outcome
    FROM transfer_log GROUP BY run_id, op, key
)
SELECT run_id, verb, count(*) FILTER (outcome = 'done') AS n_done, count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'planned') AS n_planned,
       count(*) FILTER (outcome = 'done' AND ever_failed) AS n_recovered, coalesce(sum(bytes), 0)::BIGINT AS bytes_done
FROM changes FULL JOIN transfer_runs USING (run_id) GROUP BY ALL
