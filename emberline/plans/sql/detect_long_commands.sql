-- compare: json_detail parsed, numbers to 12 significant digits
SELECT p.lastTime AS time, p.host AS object, CAST(40 AS INTEGER) AS risk_score,
  'Unusually Long Command Line' AS detection_name, 'Time Series Spikes rule: a command line far longer than usual on its host.' AS description,
  json_merge_patch('{}', to_json({'host': p.host, 'process_user': p.process_user, 'process_image': p.process_image,
    'process_cmd': p.process_cmd, 'count': p.count, 'firstTime': strftime(p.firstTime, '%Y-%m-%d %H:%M:%S'),
    'lastTime': strftime(p.lastTime, '%Y-%m-%d %H:%M:%S'), 'process_cmd_length': p.process_cmd_length,
    'avg': b.avg, 'stdev': b.stdev}))::VARCHAR AS json_detail,
  '' AS mitre,
  md5(p.host || '|' || coalesce(p.process_user, '') || '|' || p.process_image || '|' || p.process_cmd) AS evidence_key
FROM (SELECT host, process_user, process_image, process_cmd, count(*) AS count, min(time) AS firstTime,
  max(time) AS lastTime, CAST(length(process_cmd) AS INTEGER) AS process_cmd_length
FROM process_launches
WHERE process_cmd IS NOT NULL AND process_image IS NOT NULL
  AND NOT suffix(process_image, 'chrome.exe') AND NOT suffix(process_image, 'firefox.exe')
GROUP BY 1, 2, 3, 4) p JOIN (SELECT host, count(*) AS groups, avg(process_cmd_length) AS avg, stddev_samp(process_cmd_length) AS stdev
FROM (SELECT host, process_user, process_image, process_cmd, count(*) AS count, min(time) AS firstTime,
  max(time) AS lastTime, CAST(length(process_cmd) AS INTEGER) AS process_cmd_length
FROM process_launches
WHERE process_cmd IS NOT NULL AND process_image IS NOT NULL
  AND NOT suffix(process_image, 'chrome.exe') AND NOT suffix(process_image, 'firefox.exe')
GROUP BY 1, 2, 3, 4) p GROUP BY host) b ON p.host = b.host
WHERE p.process_cmd_length > b.avg + 6 * b.stdev
