-- Usage per power-of-two size class and age band.
WITH aged AS (SELECT size, mtime_ms, (1719792000000 - mtime_ms) / 86400000 AS age FROM src_manifest)
SELECT coalesce(list_max([1::BIGINT << bit FOR bit IN range(62) IF 1::BIGINT << bit <= size]), 0) AS size_from,
       CASE WHEN mtime_ms <= 0 THEN 'unset' WHEN age < 0 THEN 'future' WHEN age < 30 THEN 'month'
            WHEN age < 90 THEN 'quarter' WHEN age < 365 THEN 'year' ELSE 'older' END AS age_band,
       count(*) AS n_objects, sum(size)::BIGINT AS n_bytes
FROM aged GROUP BY ALL
