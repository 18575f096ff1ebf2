-- Pairs of directories with a Jaccard similarity of at least a half, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY directory) AS n
    FROM (SELECT DISTINCT regexp_extract(key, '(?s)^.*/') AS directory, sha256 FROM src_manifest WHERE sha256 IS NOT NULL AND size > 0)
    QUALIFY n > 1
)
SELECT a.directory AS directory_a, b.directory AS directory_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.sha256 = b.sha256 AND a.directory < b.directory
GROUP BY a.directory, b.directory, a.n, b.n HAVING similarity >= 0.5
