-- Which objects are recent, among their directory's latest three, or its latest of a month.
WITH dated AS (
    SELECT *, regexp_extract(key, '(?s)^.*/') AS directory, strftime(epoch_ms(mtime_ms), '%Y-%m') AS month FROM src_manifest
), decided AS (
    SELECT key, size,
           CASE WHEN mtime_ms >= 1717200000000 THEN 'recent'
                WHEN row_number() OVER (PARTITION BY directory ORDER BY mtime_ms DESC, key) <= 3 THEN 'latest'
                WHEN row_number() OVER (PARTITION BY directory, month ORDER BY mtime_ms DESC, key) = 1 THEN 'monthly'
                ELSE 'expired' END AS reason
    FROM dated
)
SELECT key, size, if(reason = 'expired', 'delete', 'keep') AS action, reason FROM decided
