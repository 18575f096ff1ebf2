-- Replica-only keys, grouped under their shortest directory that the source lacks.
WITH extra AS (FROM dst_manifest ANTI JOIN src_manifest USING (key)),
src_directories AS (
    SELECT unnest([substr(key, 1, i) FOR i IN range(1, length(key) + 1) IF substr(key, i, 1) = '/']) AS directory FROM src_manifest
), extra_directories AS (
    SELECT key, unnest([substr(key, 1, i) FOR i IN range(1, length(key) + 1) IF substr(key, i, 1) = '/']) AS directory FROM extra
), covers AS (
    SELECT key, min(directory) AS directory FROM extra_directories ANTI JOIN src_directories USING (directory) GROUP BY key
)
SELECT coalesce(directory, key) AS target, directory IS NOT NULL AS is_prefix,
       count(*) AS n_objects, sum(size)::BIGINT AS n_bytes
FROM extra LEFT JOIN covers USING (key) GROUP BY ALL
