-- Totals per listing and top-level prefix, with their changes.
WITH listed AS (
    FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY listed_on, key ORDER BY mtime_ms DESC, size DESC) = 1
), grid AS (
    SELECT prefix, unnest((SELECT list(DISTINCT listed_on) FROM listed)) AS listed_on
    FROM (SELECT DISTINCT regexp_extract(key, '^[^/]*/') AS prefix FROM listed)
), totals AS (
    SELECT g.listed_on, g.prefix, count(l.key) AS n_objects, coalesce(sum(l.size), 0)::BIGINT AS n_bytes
    FROM grid g LEFT JOIN listed l ON l.listed_on = g.listed_on AND regexp_extract(l.key, '^[^/]*/') = g.prefix
    GROUP BY ALL
)
SELECT *, n_objects - lag(n_objects) OVER by_date AS delta_objects, n_bytes - lag(n_bytes) OVER by_date AS delta_bytes
FROM totals WINDOW by_date AS (PARTITION BY prefix ORDER BY listed_on)
