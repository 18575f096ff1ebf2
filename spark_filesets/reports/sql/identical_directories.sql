-- Directories whose sorted entries are equal, compared in full.
WITH objects AS (SELECT 'src' AS side, * FROM src_manifest UNION ALL SELECT 'dst', * FROM dst_manifest),
below AS (SELECT *, unnest([substr(key, 1, i) FOR i IN range(1, length(key) + 1) IF substr(key, i, 1) = '/']) AS directory FROM objects),
trees AS (
    SELECT side, directory, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes,
           list([substr(key, length(directory) + 1), size::VARCHAR, sha256] ORDER BY key) AS entries
    FROM below GROUP BY side, directory HAVING count(sha256) = count(*)
)
SELECT side, directory, n_objects, n_bytes, count(*) OVER (PARTITION BY entries) AS n_twins,
       first_value(side) OVER twins AS first_side, first_value(directory) OVER twins AS first_directory
FROM trees
WINDOW twins AS (PARTITION BY entries ORDER BY side DESC, directory)
QUALIFY n_twins > 1
