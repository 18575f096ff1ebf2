-- Blocks of 256 bytes, which are 512 hex digits, that a changed object shares with its replica.
WITH changed AS (
    SELECT key, octet_length(s.content) AS size,
           regexp_extract_all(hex(s.content), '.{1,512}') AS blocks, regexp_extract_all(hex(d.content), '.{1,512}') AS held
    FROM src_objects s JOIN dst_objects d USING (key) WHERE s.content <> d.content
), reused AS (
    SELECT key, count(*) AS n, sum(length(block) // 2) AS n_bytes
    FROM (SELECT key, unnest(blocks) AS block FROM changed)
    SEMI JOIN (SELECT key, unnest(held) AS block FROM changed) USING (key, block)
    GROUP BY key
)
SELECT key, size, len(blocks) AS n_blocks, coalesce(n, 0) AS n_reused, (size - coalesce(n_bytes, 0))::BIGINT AS bytes_to_send
FROM changed LEFT JOIN reused USING (key)
