SELECT time, source, source_detail, host, process_authentihash, process_cmd, process_cpu_load, process_cwd, process_image, process_image_company, process_image_description, process_image_file_version, process_image_product, process_imphash, process_integrity, process_is_hidden, process_is_rare, process_logon_guid, process_guid, process_md5, process_mem_used, process_name, process_os, process_parent_cmd, process_parent_cwd, process_parent_image, process_parent_guid, process_parent_md5, process_parent_name, process_parent_path, process_parent_sha1, process_parent_sha256, process_path, process_pgid, process_pid, process_ppid, process_priority, process_sha1, process_sha256, process_start, process_term_sess_id, process_threadid, process_title, process_uid, process_auid, process_uptime, process_user, process_level FROM process_launches
WHERE time >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-26 00:00:00+00'
