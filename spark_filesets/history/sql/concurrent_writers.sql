-- Runs that overlapped on equal or nested roots, by comparing every two of them.
WITH writers AS (
    SELECT run_id, rtrim(coalesce(dst_root, src_root), '/') AS root, started_ms, ended_ms FROM transfer_runs WHERE NOT dry_run
)
SELECT a.run_id, a.root, count(*) AS n_clashes, min(b.run_id) AS first_clash
FROM writers a JOIN writers b
  ON a.run_id <> b.run_id
 AND coalesce(a.started_ms < b.ended_ms, true) AND coalesce(b.started_ms < a.ended_ms, true)
 AND (starts_with(a.root || '/', b.root || '/') OR starts_with(b.root || '/', a.root || '/'))
GROUP BY ALL
