-- The least-squares line through each prefix's bytes, 28 days after the last listing.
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
), points AS (
    SELECT *, listed_on - DATE '2024-01-01' AS day FROM totals
)
SELECT prefix, arg_max(n_bytes, listed_on) AS last_bytes, max(listed_on) + 28 AS forecast_on,
       if(count(*) > 1, greatest(avg(n_bytes) + regr_slope(n_bytes, day) * (max(day) + 28 - avg(day)), 0), NULL) AS forecast_bytes
FROM points GROUP BY prefix
