-- The hundredth of each top-level prefix with the smallest tickets.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY prefix) AS n,
           row_number() OVER (PARTITION BY prefix ORDER BY sha256('audit:' || key)) AS place
    FROM (SELECT key, regexp_extract(key, '^[^/]*/') AS prefix, size FROM src_manifest)
)
SELECT key, prefix, size, n / ceil(n / 100) AS weight FROM ranked WHERE place <= ceil(n / 100)
