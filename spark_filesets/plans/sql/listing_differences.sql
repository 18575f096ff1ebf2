-- The keys whose presence, size or digest differs between the source's listing and the replica's.
SELECT key,
       CASE WHEN d.key IS NULL THEN 'missing' WHEN s.key IS NULL THEN 'extra' WHEN s.size <> d.size THEN 'size'
            WHEN s.sha256 IS NULL OR d.sha256 IS NULL THEN 'no_digest' ELSE 'checksum' END AS verdict,
       s.size AS src_size, d.size AS dst_size
FROM src_manifest s FULL JOIN dst_manifest d USING (key)
WHERE s.size IS DISTINCT FROM d.size OR s.sha256 IS DISTINCT FROM d.sha256
