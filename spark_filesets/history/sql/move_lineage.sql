-- Where each move ends up, found by walking back from the last moves step by step.
WITH RECURSIVE moves AS (
    SELECT DISTINCT entry_id, dense_rank() OVER (ORDER BY l.started_ms, entry_id) AS turn,
           rtrim(src_root, '/') || '/' || key AS from_path, rtrim(dst_root, '/') || '/' || dst_key AS to_path
    FROM transfer_log l JOIN transfer_runs USING (run_id)
    WHERE op = 'move' AND status = 'done' AND dst_key IS NOT NULL AND src_root IS NOT NULL AND dst_root IS NOT NULL
), linked AS (
    SELECT a.*, min(b.turn) AS successor
    FROM moves a LEFT JOIN moves b ON b.from_path = a.to_path AND b.turn > a.turn GROUP BY ALL
), traced AS (
    SELECT turn, entry_id, from_path, to_path AS final_path, 1::BIGINT AS hops FROM linked WHERE successor IS NULL
    UNION ALL
    SELECT l.turn, l.entry_id, l.from_path, t.final_path, t.hops + 1 FROM linked l JOIN traced t ON t.turn = l.successor
)
SELECT entry_id, from_path, final_path, hops FROM traced
