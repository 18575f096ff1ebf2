-- The index of the listing's pages of 1,000 keys.
SELECT page, min(key) AS first_key, max(key) AS last_key, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes
FROM (SELECT *, (row_number() OVER (ORDER BY key) - 1) // 1000 AS page FROM src_manifest)
GROUP BY page
