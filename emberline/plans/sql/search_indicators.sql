SELECT i.indicator, l.time, l.host, l.process_guid, l.process_cmd
FROM process_launches l
JOIN (SELECT DISTINCT regexp_replace(indicator, '^\s+|\s+$', '', 'g') AS indicator FROM ioc_watchlist) i
  ON contains(l.process_cmd, i.indicator)
WHERE i.indicator <> ''
