WITH levels AS (SELECT feature, level FROM (SELECT 'protocol_type' AS feature, protocol_type AS level FROM connections WHERE protocol_type IS NOT NULL
UNION
SELECT 'service' AS feature, service AS level FROM connections WHERE service IS NOT NULL
UNION
SELECT 'flag' AS feature, flag AS level FROM connections WHERE flag IS NOT NULL) l
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY level) > 1),
cells AS (SELECT conn_id, split, 'protocol_type' AS feature, protocol_type AS v FROM connections
UNION ALL
SELECT conn_id, split, 'service' AS feature, service AS v FROM connections
UNION ALL
SELECT conn_id, split, 'flag' AS feature, flag AS v FROM connections)
SELECT c.conn_id, c.split, l.feature || '_' || l.level AS "column", CAST(CASE WHEN c.v = l.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM cells c JOIN levels l ON l.feature = c.feature
