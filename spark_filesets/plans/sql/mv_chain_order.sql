-- Waves and cycles of the unambiguous moves, found by walking every chain step by step.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT key, dst_key FROM change_requests
    WHERE op = 'move' AND coalesce(NOT list_has_any(string_split(key, '/'), ['', '.', '..']), false)
      AND coalesce(NOT list_has_any(string_split(dst_key, '/'), ['', '.', '..']), false)
), moves AS (
    FROM pairs QUALIFY count(*) OVER (PARTITION BY key) = 1 AND count(*) OVER (PARTITION BY dst_key) = 1
), reach AS (
    SELECT key AS origin, key, dst_key FROM moves
    UNION
    SELECT r.origin, m.key, m.dst_key FROM reach r JOIN moves m ON m.key = r.dst_key
), walks AS (
    SELECT origin AS key, bool_or(dst_key = origin) AS in_cycle, count(*) AS steps FROM reach GROUP BY origin
), members AS (
    SELECT a AS key, min(b) AS group_key, count(*) AS group_size
    FROM (SELECT origin AS a, key AS b FROM reach UNION SELECT key, origin FROM reach) GROUP BY a
)
SELECT key, dst_key, in_cycle, if(in_cycle, NULL, steps) AS wave, group_key, group_size
FROM moves JOIN walks USING (key) JOIN members USING (key)
