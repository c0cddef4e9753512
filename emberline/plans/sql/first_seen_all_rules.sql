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
