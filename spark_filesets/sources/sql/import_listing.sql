-- A verdict for every line of a raw listing, with the manifest columns of the kept lines.
WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line ELSE 'null' END::JSON AS doc FROM listing_lines
), fields AS (
    SELECT line_id, json_type(doc) = 'OBJECT' AS is_object,
           if(json_type(doc, '$.key') = 'VARCHAR', doc ->> '$.key', NULL) AS key,
           if(regexp_full_match((doc -> '$.size')::VARCHAR, '[0-9]+'), try_cast(doc ->> '$.size' AS BIGINT), NULL) AS size,
           if(regexp_full_match((doc -> '$.mtime_ms')::VARCHAR, '[0-9]+'),
              try_cast(doc ->> '$.mtime_ms' AS BIGINT), NULL) AS mtime_ms,
           coalesce(regexp_full_match((doc -> '$.sha256')::VARCHAR, 'null|"[0-9a-fA-F]{64}"'), true) AS sound_digest,
           lower(doc ->> '$.sha256') AS sha256
    FROM documents
), faults AS (
    SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                   WHEN NOT coalesce(NOT list_has_any(string_split(key, '/'), ['', '.', '..']), false) THEN 'bad_key'
                   WHEN size IS NULL OR mtime_ms IS NULL OR NOT sound_digest THEN 'bad_value' END AS fault
    FROM fields
), kept AS (
    FROM faults WHERE fault IS NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY mtime_ms DESC, line_id DESC) = 1
)
SELECT line_id, if(k.key IS NULL, coalesce(f.fault, 'repeat'), 'kept') AS verdict, k.key, k.size, k.mtime_ms, k.sha256
FROM faults f LEFT JOIN kept k USING (line_id)
