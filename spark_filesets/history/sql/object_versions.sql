-- The longest runs of consecutive listings that show a key unchanged.
WITH listed AS (
    FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY listed_on, key ORDER BY mtime_ms DESC, size DESC) = 1
), calendar AS (
    SELECT listed_on, row_number() OVER (ORDER BY listed_on) AS number, lead(listed_on) OVER (ORDER BY listed_on) AS later
    FROM (SELECT DISTINCT listed_on FROM listing_history)
), islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY key, size, mtime_ms ORDER BY listed_on) AS island
    FROM listed JOIN calendar USING (listed_on)
), spans AS (
    SELECT key, size, mtime_ms, min(listed_on) AS valid_from, max(listed_on) AS listed_on
    FROM islands GROUP BY key, size, mtime_ms, island
)
SELECT key, valid_from, later AS valid_to, size, mtime_ms, row_number() OVER (PARTITION BY key ORDER BY valid_from) AS version_no
FROM spans JOIN calendar USING (listed_on)
