SELECT split, feature, value, count(*) AS rows
FROM (
  SELECT split, 'protocol_type' AS feature, protocol_type AS value FROM connections
  UNION ALL SELECT split, 'service', service FROM connections
  UNION ALL SELECT split, 'flag', flag FROM connections
  UNION ALL SELECT split, 'land', CAST(land AS VARCHAR) FROM connections
  UNION ALL SELECT split, 'logged_in', CAST(logged_in AS VARCHAR) FROM connections
  UNION ALL SELECT split, 'root_shell', CAST(root_shell AS VARCHAR) FROM connections
  UNION ALL SELECT split, 'su_attempted', CAST(su_attempted AS VARCHAR) FROM connections
  UNION ALL SELECT split, 'is_host_login', CAST(is_host_login AS VARCHAR) FROM connections
  UNION ALL SELECT split, 'is_guest_login', CAST(is_guest_login AS VARCHAR) FROM connections
) v
GROUP BY split, feature, value
