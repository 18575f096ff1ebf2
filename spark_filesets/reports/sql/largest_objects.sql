-- The ten largest objects of each top-level prefix.
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY size DESC, key) AS place, key, size,
       size / nullif(sum(size) OVER (PARTITION BY prefix), 0) AS share
FROM (SELECT *, regexp_extract(key, '^[^/]*/') AS prefix FROM src_manifest)
QUALIFY place <= 10
