-- Usage per top-level prefix and extension, with subtotals.
WITH typed AS (
    SELECT regexp_extract(key, '^[^/]*/') AS top, size,
           translate(regexp_extract(string_split(key, '/')[-1], '(?s)^.+(\.[^.]*)$', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS suffix
    FROM src_manifest
)
SELECT coalesce(top, '*') AS prefix, coalesce(suffix, '*') AS extension,
       count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS n_bytes, count(*) FILTER (size = 0) AS n_empty
FROM typed GROUP BY CUBE (top, suffix)
