WITH idx AS (
  SELECT process_guid, process_parent_guid, time, host, process_user, process_image, process_cmd,
         process_parent_image, process_parent_cmd
  FROM process_launches WHERE process_guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY process_guid ORDER BY time ASC NULLS LAST, process_cmd ASC NULLS LAST,
      process_parent_guid NULLS FIRST, host NULLS FIRST, process_user NULLS FIRST, process_image NULLS FIRST,
      process_parent_image NULLS FIRST, process_parent_cmd NULLS FIRST) = 1),
seeds AS (SELECT DISTINCT evidence_key AS seed_guid FROM (
SELECT s.signal_id, s.time, s.object, s.detection_name, s.description, s.risk_score, s.json_detail,
  s."references", s.evidence_key, a.alert_id, a.earliest, a.latest, a.total_risk
FROM (SELECT signal_id, time, object, detection_name, description, risk_score, json_detail, "references", evidence_key
FROM (SELECT md5(coalesce(CAST(CAST(floor(epoch(time)) AS BIGINT) AS VARCHAR), '') || '|' || coalesce(object, '') || '|' || coalesce(detection_name, '') || '|' || coalesce(evidence_key, '')) AS signal_id, *, list_transform(list_filter(string_split(coalesce(mitre, ''), ';'), lambda x: x <> ''),
    lambda x: {'id': x, 'kind': CASE WHEN starts_with(x, 'CAR-') THEN 'car' ELSE 'attack' END,
          'url': CASE WHEN starts_with(x, 'CAR-') THEN 'https://car.mitre.org/analytics/' ELSE 'https://attack.mitre.org/techniques/' END || x || '/'}) AS "references" FROM (SELECT time, host AS object, CAST(10 AS INTEGER) AS risk_score, 'Reg.exe called from Command Shell' AS detection_name,
  'Signature rule: the registry tool was started from a command shell.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'CAR-2013-03-001;T1012;T1112;T1547;T1574' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE suffix(process_image, 'reg.exe') AND suffix(process_parent_image, 'cmd.exe')
UNION ALL
SELECT time, host AS object, CAST(80 AS INTEGER) AS risk_score, 'wevtutil clearing event log' AS detection_name,
  'Signature rule: the event-log utility cleared a system log.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'T1551' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE contains(process_image, 'wevtutil') AND regexp_matches(process_cmd, '(?s)cl.*(System|Security|Setup|Application)')
UNION ALL
SELECT time, host AS object, CAST(60 AS INTEGER) AS risk_score, 'Encoded Powershell' AS detection_name,
  'Signature rule: PowerShell started with an encoded command.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'T1086' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE suffix(process_image, 'powershell.exe') AND contains(lower(process_cmd), '-enc')
UNION ALL
SELECT time, host AS object, CAST(40 AS INTEGER) AS risk_score, 'Quick execution of a series of suspicious commands' AS detection_name,
  'Signature rule: a host launched a quick series of discovery and execution tools.' AS description,
  to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'host': host, 'count': count,
    'window': {'start': strftime(time, '%Y-%m-%d %H:%M:%S'), 'end': strftime(window_end, '%Y-%m-%d %H:%M:%S')},
    'unique_processes': unique_processes, 'unique_cmd_lines': unique_cmd_lines})::VARCHAR AS json_detail,
  'CAR-2013-04-002;T1003;T1069;T1057;T1021;T1543;T1112;T1574;T1018;T1569;T1053;T1029;T1033;T1007;T1082;T1049;T1016;T1010;T1518;T1046;T1562;T1098;T1059;T1012' AS mitre, host || '|' || strftime(time, '%Y-%m-%d %H:%M:%S') AS evidence_key
FROM (SELECT to_timestamp(floor(epoch(time) / 300) * 300) AS time,
  to_timestamp(floor(epoch(time) / 300) * 300 + 300) AS window_end, host, count(*) AS count,
  list_sort(list_distinct(list(process_image))) AS unique_processes,
  list_sort(list_distinct(list(process_cmd))) AS unique_cmd_lines
FROM process_launches WHERE time IS NOT NULL AND (suffix(process_image, 'arp.exe') OR suffix(process_image, 'at.exe') OR suffix(process_image, 'attrib.exe') OR suffix(process_image, 'cscript.exe') OR suffix(process_image, 'dsquery.exe') OR suffix(process_image, 'hostname.exe') OR suffix(process_image, 'ipconfig.exe') OR suffix(process_image, 'mimikatz.exe') OR suffix(process_image, 'nbstat.exe') OR suffix(process_image, 'net.exe') OR suffix(process_image, 'netsh.exe') OR suffix(process_image, 'nslookup.exe') OR suffix(process_image, 'ping.exe') OR suffix(process_image, 'quser.exe') OR suffix(process_image, 'qwinsta.exe') OR suffix(process_image, 'reg.exe') OR suffix(process_image, 'runas.exe') OR suffix(process_image, 'sc.exe') OR suffix(process_image, 'schtasks.exe') OR suffix(process_image, 'ssh.exe') OR suffix(process_image, 'systeminfo.exe') OR suffix(process_image, 'taskkill.exe') OR suffix(process_image, 'telnet.exe') OR suffix(process_image, 'tracert.exe') OR suffix(process_image, 'wscript.exe') OR suffix(process_image, 'xcopy.exe'))
GROUP BY 1, 2, 3) g WHERE count > 5
UNION ALL
SELECT time, host AS object, CAST(5 AS INTEGER) AS risk_score, 'First Process Launch on Host' AS detection_name,
  'First Time Seen rule: an image ran on this host for the first time.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY host, process_image ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND host IS NOT NULL AND process_image IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
SELECT time, host AS object, CAST(5 AS INTEGER) AS risk_score, 'First Active User on Host' AS detection_name,
  'First Time Seen rule: a user was active on this host for the first time.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY host, process_user ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND host IS NOT NULL AND process_user IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
SELECT time, process_image AS object, CAST(5 AS INTEGER) AS risk_score, 'New MD5 for process path' AS detection_name,
  'First Time Seen rule: an image path appeared with a new MD5.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY process_image, process_md5 ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND process_image IS NOT NULL AND process_md5 IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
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
WHERE p.process_cmd_length > b.avg + 6 * b.stdev) d)
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY json_detail) = 1) s JOIN (SELECT md5(CAST(CAST(floor(epoch(earliest)) AS BIGINT) AS VARCHAR) || object) AS alert_id, object, earliest, latest, total_risk,
  signal_ids, reference_ids, detection_names
FROM (SELECT object, min(time) AS earliest, max(time) AS latest, CAST(sum(risk_score) AS BIGINT) AS total_risk,
        list_sort(list_distinct(list(signal_id))) AS signal_ids,
        list_sort(list_distinct(flatten(list(list_transform("references", lambda r: r.id))))) AS reference_ids,
        list_sort(list_distinct(list(detection_name))) AS detection_names
      FROM (SELECT signal_id, time, object, detection_name, description, risk_score, json_detail, "references", evidence_key
FROM (SELECT md5(coalesce(CAST(CAST(floor(epoch(time)) AS BIGINT) AS VARCHAR), '') || '|' || coalesce(object, '') || '|' || coalesce(detection_name, '') || '|' || coalesce(evidence_key, '')) AS signal_id, *, list_transform(list_filter(string_split(coalesce(mitre, ''), ';'), lambda x: x <> ''),
    lambda x: {'id': x, 'kind': CASE WHEN starts_with(x, 'CAR-') THEN 'car' ELSE 'attack' END,
          'url': CASE WHEN starts_with(x, 'CAR-') THEN 'https://car.mitre.org/analytics/' ELSE 'https://attack.mitre.org/techniques/' END || x || '/'}) AS "references" FROM (SELECT time, host AS object, CAST(10 AS INTEGER) AS risk_score, 'Reg.exe called from Command Shell' AS detection_name,
  'Signature rule: the registry tool was started from a command shell.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'CAR-2013-03-001;T1012;T1112;T1547;T1574' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE suffix(process_image, 'reg.exe') AND suffix(process_parent_image, 'cmd.exe')
UNION ALL
SELECT time, host AS object, CAST(80 AS INTEGER) AS risk_score, 'wevtutil clearing event log' AS detection_name,
  'Signature rule: the event-log utility cleared a system log.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'T1551' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE contains(process_image, 'wevtutil') AND regexp_matches(process_cmd, '(?s)cl.*(System|Security|Setup|Application)')
UNION ALL
SELECT time, host AS object, CAST(60 AS INTEGER) AS risk_score, 'Encoded Powershell' AS detection_name,
  'Signature rule: PowerShell started with an encoded command.' AS description, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail, 'T1086' AS mitre, process_guid AS evidence_key
FROM process_launches WHERE suffix(process_image, 'powershell.exe') AND contains(lower(process_cmd), '-enc')
UNION ALL
SELECT time, host AS object, CAST(40 AS INTEGER) AS risk_score, 'Quick execution of a series of suspicious commands' AS detection_name,
  'Signature rule: a host launched a quick series of discovery and execution tools.' AS description,
  to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'host': host, 'count': count,
    'window': {'start': strftime(time, '%Y-%m-%d %H:%M:%S'), 'end': strftime(window_end, '%Y-%m-%d %H:%M:%S')},
    'unique_processes': unique_processes, 'unique_cmd_lines': unique_cmd_lines})::VARCHAR AS json_detail,
  'CAR-2013-04-002;T1003;T1069;T1057;T1021;T1543;T1112;T1574;T1018;T1569;T1053;T1029;T1033;T1007;T1082;T1049;T1016;T1010;T1518;T1046;T1562;T1098;T1059;T1012' AS mitre, host || '|' || strftime(time, '%Y-%m-%d %H:%M:%S') AS evidence_key
FROM (SELECT to_timestamp(floor(epoch(time) / 300) * 300) AS time,
  to_timestamp(floor(epoch(time) / 300) * 300 + 300) AS window_end, host, count(*) AS count,
  list_sort(list_distinct(list(process_image))) AS unique_processes,
  list_sort(list_distinct(list(process_cmd))) AS unique_cmd_lines
FROM process_launches WHERE time IS NOT NULL AND (suffix(process_image, 'arp.exe') OR suffix(process_image, 'at.exe') OR suffix(process_image, 'attrib.exe') OR suffix(process_image, 'cscript.exe') OR suffix(process_image, 'dsquery.exe') OR suffix(process_image, 'hostname.exe') OR suffix(process_image, 'ipconfig.exe') OR suffix(process_image, 'mimikatz.exe') OR suffix(process_image, 'nbstat.exe') OR suffix(process_image, 'net.exe') OR suffix(process_image, 'netsh.exe') OR suffix(process_image, 'nslookup.exe') OR suffix(process_image, 'ping.exe') OR suffix(process_image, 'quser.exe') OR suffix(process_image, 'qwinsta.exe') OR suffix(process_image, 'reg.exe') OR suffix(process_image, 'runas.exe') OR suffix(process_image, 'sc.exe') OR suffix(process_image, 'schtasks.exe') OR suffix(process_image, 'ssh.exe') OR suffix(process_image, 'systeminfo.exe') OR suffix(process_image, 'taskkill.exe') OR suffix(process_image, 'telnet.exe') OR suffix(process_image, 'tracert.exe') OR suffix(process_image, 'wscript.exe') OR suffix(process_image, 'xcopy.exe'))
GROUP BY 1, 2, 3) g WHERE count > 5
UNION ALL
SELECT time, host AS object, CAST(5 AS INTEGER) AS risk_score, 'First Process Launch on Host' AS detection_name,
  'First Time Seen rule: an image ran on this host for the first time.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY host, process_image ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND host IS NOT NULL AND process_image IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
SELECT time, host AS object, CAST(5 AS INTEGER) AS risk_score, 'First Active User on Host' AS detection_name,
  'First Time Seen rule: a user was active on this host for the first time.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY host, process_user ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND host IS NOT NULL AND process_user IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
SELECT time, process_image AS object, CAST(5 AS INTEGER) AS risk_score, 'New MD5 for process path' AS detection_name,
  'First Time Seen rule: an image path appeared with a new MD5.' AS description, json_detail, '' AS mitre, process_guid AS evidence_key
FROM (SELECT *, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR AS json_detail,
        row_number() OVER (PARTITION BY process_image, process_md5 ORDER BY time, process_guid, json_merge_patch('{}', to_json({'time': strftime(time, '%Y-%m-%d %H:%M:%S'), 'source': nullif(source, '  '), 'source_detail': nullif(source_detail, '  '), 'host': nullif(host, '  '), 'process_authentihash': nullif(process_authentihash, '  '), 'process_cmd': nullif(process_cmd, '  '), 'process_cpu_load': process_cpu_load, 'process_cwd': nullif(process_cwd, '  '), 'process_image': nullif(process_image, '  '), 'process_image_company': nullif(process_image_company, '  '), 'process_image_description': nullif(process_image_description, '  '), 'process_image_file_version': nullif(process_image_file_version, '  '), 'process_image_product': nullif(process_image_product, '  '), 'process_imphash': nullif(process_imphash, '  '), 'process_integrity': nullif(process_integrity, '  '), 'process_is_hidden': nullif(process_is_hidden, '  '), 'process_is_rare': nullif(process_is_rare, '  '), 'process_logon_guid': nullif(process_logon_guid, '  '), 'process_guid': nullif(process_guid, '  '), 'process_md5': nullif(process_md5, '  '), 'process_mem_used': process_mem_used, 'process_name': nullif(process_name, '  '), 'process_os': nullif(process_os, '  '), 'process_parent_cmd': nullif(process_parent_cmd, '  '), 'process_parent_cwd': nullif(process_parent_cwd, '  '), 'process_parent_image': nullif(process_parent_image, '  '), 'process_parent_guid': nullif(process_parent_guid, '  '), 'process_parent_md5': nullif(process_parent_md5, '  '), 'process_parent_name': nullif(process_parent_name, '  '), 'process_parent_path': nullif(process_parent_path, '  '), 'process_parent_sha1': nullif(process_parent_sha1, '  '), 'process_parent_sha256': nullif(process_parent_sha256, '  '), 'process_path': nullif(process_path, '  '), 'process_pgid': nullif(process_pgid, '  '), 'process_pid': nullif(process_pid, '  '), 'process_ppid': nullif(process_ppid, '  '), 'process_priority': nullif(process_priority, '  '), 'process_sha1': nullif(process_sha1, '  '), 'process_sha256': nullif(process_sha256, '  '), 'process_start': strftime(process_start, '%Y-%m-%d %H:%M:%S'), 'process_term_sess_id': nullif(process_term_sess_id, '  '), 'process_threadid': nullif(process_threadid, '  '), 'process_title': nullif(process_title, '  '), 'process_uid': nullif(process_uid, '  '), 'process_auid': nullif(process_auid, '  '), 'process_uptime': process_uptime, 'process_user': nullif(process_user, '  '), 'process_level': nullif(process_level, '  ')}))::VARCHAR) AS rn
      FROM (SELECT * FROM process_launches) s WHERE time IS NOT NULL AND process_image IS NOT NULL AND process_md5 IS NOT NULL) f
WHERE rn = 1 AND time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
UNION ALL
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
WHERE p.process_cmd_length > b.avg + 6 * b.stdev) d)
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY json_detail) = 1) s GROUP BY object) a
WHERE total_risk > 150) a ON s.object = a.object
) al
  WHERE detection_name IN ('Reg.exe called from Command Shell', 'wevtutil clearing event log', 'Encoded Powershell', 'First Process Launch on Host', 'First Active User on Host', 'New MD5 for process path') AND evidence_key IS NOT NULL),
known AS (SELECT s.seed_guid, i.* FROM seeds s JOIN idx i ON i.process_guid = s.seed_guid)
SELECT seed_guid, 'self' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM known
UNION ALL
SELECT DISTINCT p.seed_guid, 'child' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT k.seed_guid, c.process_guid AS guid FROM known k JOIN idx c ON c.process_parent_guid = k.seed_guid) p JOIN idx i ON i.process_guid = p.guid
UNION ALL
SELECT DISTINCT p.seed_guid, 'grandchild' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT ch.seed_guid, g.process_guid AS guid FROM (SELECT k.seed_guid, c.process_guid AS guid FROM known k JOIN idx c ON c.process_parent_guid = k.seed_guid) ch JOIN idx g ON g.process_parent_guid = ch.guid) p JOIN idx i ON i.process_guid = p.guid
UNION ALL
SELECT DISTINCT p.seed_guid, 'sibling' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT k.seed_guid, s.process_guid AS guid FROM known k JOIN idx s ON s.process_parent_guid = k.process_parent_guid WHERE s.process_guid <> k.seed_guid) p JOIN idx i ON i.process_guid = p.guid
UNION ALL
SELECT DISTINCT p.seed_guid, 'cousin' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT a1.seed_guid, c.process_guid AS guid FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1
  JOIN idx u ON u.process_parent_guid = a1.process_parent_guid AND u.process_guid <> a1.process_guid
  JOIN idx c ON c.process_parent_guid = u.process_guid) p JOIN idx i ON i.process_guid = p.guid
UNION ALL
SELECT DISTINCT p.seed_guid, 'second_cousin' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT a2.seed_guid, c.process_guid AS guid FROM (SELECT a1.seed_guid, a.* FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1 JOIN idx a ON a.process_guid = a1.process_parent_guid) a2
  JOIN idx ga ON ga.process_parent_guid = a2.process_parent_guid AND ga.process_guid <> a2.process_guid
  JOIN idx p ON p.process_parent_guid = ga.process_guid
  JOIN idx c ON c.process_parent_guid = p.process_guid) p JOIN idx i ON i.process_guid = p.guid
UNION ALL
SELECT seed_guid, 'parent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) x
UNION ALL
SELECT seed_guid, 'grandparent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT a1.seed_guid, a.* FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1 JOIN idx a ON a.process_guid = a1.process_parent_guid) x
UNION ALL
SELECT seed_guid, 'great_grandparent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT a2.seed_guid, a.* FROM (SELECT a1.seed_guid, a.* FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1 JOIN idx a ON a.process_guid = a1.process_parent_guid) a2 JOIN idx a ON a.process_guid = a2.process_parent_guid) x
