SELECT conn_id, CAST(CASE WHEN su_attempted = 2 THEN 0 ELSE su_attempted END AS INTEGER) AS su_attempted FROM connections
