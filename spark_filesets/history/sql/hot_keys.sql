-- Keys with at least 0.15% of all notifications.
SELECT key, count(*) AS n_events FROM change_feed GROUP BY key
HAVING count(*) >= 0.0015::DOUBLE * (SELECT count(*) FROM change_feed)
