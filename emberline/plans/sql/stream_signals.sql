-- compare: json_detail parsed, numbers to 12 significant digits
WITH updates AS (SELECT signal_id, time, object, detection_name, description, risk_score, json_detail, "references", evidence_key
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
) d)
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY json_detail) = 1)
SELECT signal_id, time, object, detection_name, description, risk_score, json_detail, "references", evidence_key
FROM signal_store WHERE signal_id NOT IN (SELECT signal_id FROM updates)
UNION ALL SELECT * FROM updates
