-- Keys that a listing lacks although both its neighbours hold them.
WITH listed AS (SELECT DISTINCT listed_on, key FROM listing_history), calendar AS (
    SELECT listed_on, lag(listed_on) OVER (ORDER BY listed_on) AS earlier, lead(listed_on) OVER (ORDER BY listed_on) AS later
    FROM (SELECT DISTINCT listed_on FROM listing_history)
)
SELECT c.listed_on, regexp_extract(a.key, '^[^/]*/') AS prefix, count(*) AS n_expected,
       count(*) - count(here.key) AS n_missing, n_missing * 5 > n_expected AS suspect
FROM calendar c
JOIN listed a ON a.listed_on = c.earlier
JOIN listed b ON b.listed_on = c.later AND b.key = a.key
LEFT JOIN listed here ON here.listed_on = c.listed_on AND here.key = a.key
GROUP BY 1, 2
