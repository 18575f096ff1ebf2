-- The plan of a mirror in each comparison mode.
WITH pairs AS (
    SELECT unnest(['size', 'mtime', 'checksum']) AS compare, key, s.size AS src_size, d.size AS dst_size,
           s.mtime_ms > d.mtime_ms AS newer, s.sha256 = d.sha256 AS same_digest
    FROM src_manifest s FULL JOIN dst_manifest d USING (key)
), decided AS (
    SELECT *, CASE WHEN dst_size IS NULL THEN ['create', 'missing']
                   WHEN src_size IS NULL THEN ['delete', 'extra']
                   WHEN src_size <> dst_size THEN ['update', 'size']
                   WHEN compare = 'mtime' AND newer THEN ['update', 'mtime']
                   WHEN compare = 'checksum' AND same_digest IS NULL THEN ['error', 'no_digest']
                   WHEN compare = 'checksum' AND NOT same_digest THEN ['update', 'checksum']
                   ELSE ['skip', 'same'] END AS decision
    FROM pairs
)
SELECT compare, key, decision[1] AS action, decision[2] AS reason, src_size, dst_size FROM decided
