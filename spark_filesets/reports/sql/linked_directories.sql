-- Groups of directories that share content, found by walking every link.
WITH RECURSIVE objects AS (SELECT regexp_extract(key, '(?s)^.*/') AS directory, size, sha256 FROM src_manifest),
hubs AS (
    SELECT DISTINCT directory, min(directory) OVER (PARTITION BY sha256, size) AS hub
    FROM objects WHERE sha256 IS NOT NULL AND size > 0
), links AS (
    SELECT directory AS a, hub AS b FROM hubs UNION SELECT hub, directory FROM hubs
), reach AS (
    SELECT a AS origin, a AS directory FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = directory WHERE b > origin
), labelled AS (
    SELECT directory, coalesce(origin, directory) AS group_key, sum(size) AS size
    FROM objects LEFT JOIN (SELECT directory, min(origin) AS origin FROM reach GROUP BY directory) USING (directory)
    GROUP BY ALL
)
SELECT directory, group_key, count(*) OVER (PARTITION BY group_key) AS n_directories,
       (sum(size) OVER (PARTITION BY group_key))::BIGINT AS group_bytes
FROM labelled
