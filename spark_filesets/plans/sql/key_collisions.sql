-- Keys that are equal once case and Unicode form are ignored.
SELECT key, folded, count(*) OVER (PARTITION BY folded) AS n_keys,
       first_value(key) OVER (PARTITION BY folded ORDER BY mtime_ms DESC, key) AS keeper
FROM (SELECT *, lower(nfc_normalize(key)) AS folded FROM src_manifest)
QUALIFY n_keys > 1
