-- Each run's peak of simultaneous transfers, busy time and throughput.
WITH timed AS (SELECT DISTINCT * FROM transfer_log WHERE duration_ms > 0),
steps AS (
    SELECT run_id, unnest([started_ms, started_ms + duration_ms]) AS at_ms, unnest([1, -1]) AS step FROM timed
), levels AS (
    SELECT run_id, at_ms, sum(sum(step)) OVER by_time AS active, lead(at_ms) OVER by_time - at_ms AS lasts_ms
    FROM steps GROUP BY run_id, at_ms WINDOW by_time AS (PARTITION BY run_id ORDER BY at_ms)
), loads AS (
    SELECT run_id, max(active)::BIGINT AS peak, first(at_ms ORDER BY active DESC, at_ms) AS peak_at_ms,
           (sum(lasts_ms) FILTER (active > 0))::BIGINT AS busy_ms
    FROM levels GROUP BY run_id
), moved AS (
    SELECT run_id, coalesce(sum(bytes) FILTER (status = 'done'), 0)::BIGINT AS bytes_done FROM timed GROUP BY run_id
)
SELECT *, 1000 * bytes_done::DOUBLE / busy_ms AS bytes_per_s FROM loads JOIN moved USING (run_id)
