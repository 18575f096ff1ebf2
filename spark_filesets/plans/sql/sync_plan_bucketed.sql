-- The plan of a mirror by checksum.
WITH decided AS (
    SELECT key, s.size AS src_size, d.size AS dst_size,
           CASE WHEN dst_size IS NULL THEN ['create', 'missing']
                WHEN src_size IS NULL THEN ['delete', 'extra']
                WHEN src_size <> dst_size THEN ['update', 'size']
                WHEN s.sha256 IS NULL OR d.sha256 IS NULL THEN ['error', 'no_digest']
                WHEN s.sha256 <> d.sha256 THEN ['update', 'checksum']
                ELSE ['skip', 'same'] END AS decision
    FROM src_manifest s FULL JOIN dst_manifest d USING (key)
)
SELECT key, decision[1] AS action, decision[2] AS reason, src_size, dst_size FROM decided
