-- Each listing compared with the one before it.
WITH listed AS (
    FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY listed_on, key ORDER BY mtime_ms DESC, size DESC) = 1
), calendar AS (
    SELECT listed_on, lag(listed_on) OVER (ORDER BY listed_on) AS earlier, lead(listed_on) OVER (ORDER BY listed_on) AS later
    FROM (SELECT DISTINCT listed_on FROM listing_history)
), old AS (
    SELECT later AS listed_on, key, size, mtime_ms FROM listed JOIN calendar USING (listed_on) WHERE later IS NOT NULL
), new AS (
    SELECT listed_on, key, size, mtime_ms FROM listed JOIN calendar USING (listed_on) WHERE earlier IS NOT NULL
)
SELECT listed_on, key, CASE WHEN o.size IS NULL THEN 'added' WHEN n.size IS NULL THEN 'removed' ELSE 'modified' END AS change,
       o.size AS old_size, n.size AS new_size
FROM old o FULL JOIN new n USING (listed_on, key)
WHERE o.size IS DISTINCT FROM n.size OR o.mtime_ms IS DISTINCT FROM n.mtime_ms
