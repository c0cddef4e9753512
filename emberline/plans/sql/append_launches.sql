SELECT time, source, source_detail, host, process_authentihash, process_cmd, process_cpu_load, process_cwd, process_image, process_image_company, process_image_description, process_image_file_version, process_image_product, process_imphash, process_integrity, process_is_hidden, process_is_rare, process_logon_guid, process_guid, process_md5, process_mem_used, process_name, process_os, process_parent_cmd, process_parent_cwd, process_parent_image, process_parent_guid, process_parent_md5, process_parent_name, process_parent_path, process_parent_sha1, process_parent_sha256, process_path, process_pgid, process_pid, process_ppid, process_priority, process_sha1, process_sha256, process_start, process_term_sess_id, process_threadid, process_title, process_uid, process_auid, process_uptime, process_user, process_level FROM process_launches
UNION ALL
SELECT * FROM (
WITH j AS (
  SELECT source_file, line_no, try_cast(line AS JSON) AS js,
    regexp_extract(source_file, 'layout-(v[0-9]+)', 1) AS layout
  FROM sysmon_lines
),
f AS (
  SELECT CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result._time') ELSE json_extract_string(js, '$._time') END AS "_time",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.EventCode') ELSE json_extract_string(js, '$.EventCode') END AS "EventCode",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.Computer') ELSE json_extract_string(js, '$.Computer') END AS "Computer",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ProcessGuid') ELSE json_extract_string(js, '$.ProcessGuid') END AS "ProcessGuid",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ParentProcessGuid') ELSE json_extract_string(js, '$.ParentProcessGuid') END AS "ParentProcessGuid",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.CommandLine') ELSE json_extract_string(js, '$.CommandLine') END AS "CommandLine",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ParentCommandLine') ELSE json_extract_string(js, '$.ParentCommandLine') END AS "ParentCommandLine",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ProcessId') ELSE json_extract_string(js, '$.ProcessId') END AS "ProcessId",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ParentProcessId') ELSE json_extract_string(js, '$.ParentProcessId') END AS "ParentProcessId",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.Image') ELSE json_extract_string(js, '$.Image') END AS "Image",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.ParentImage') ELSE json_extract_string(js, '$.ParentImage') END AS "ParentImage",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.User') ELSE json_extract_string(js, '$.User') END AS "User",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.SecurityID') ELSE json_extract_string(js, '$.SecurityID') END AS "SecurityID",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.CurrentDirectory') ELSE json_extract_string(js, '$.CurrentDirectory') END AS "CurrentDirectory",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.Level') ELSE json_extract_string(js, '$.Level') END AS "Level",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.MD5') ELSE json_extract_string(js, '$.MD5') END AS "MD5",
    CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.SHA256') ELSE json_extract_string(js, '$.SHA256') END AS "SHA256",
    CASE WHEN layout IN ('v3') THEN NULL ELSE CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.SHA1') ELSE json_extract_string(js, '$.SHA1') END END AS "SHA1",
    CASE WHEN layout IN ('v2', 'v3') THEN NULL ELSE CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result.IMPHASH') ELSE json_extract_string(js, '$.IMPHASH') END END AS "IMPHASH"
  FROM j WHERE json_type(js) = 'OBJECT'
)
SELECT CASE WHEN regexp_full_match("_time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} (UTC|MST|PST|EST)')
    THEN try_strptime(substr("_time", 1, 19), '%Y-%m-%d %H:%M:%S')
      - to_hours(CASE substr("_time", 25) WHEN 'UTC' THEN 0 WHEN 'MST' THEN -7 WHEN 'PST' THEN -8 WHEN 'EST' THEN -5 END) END AS time,
  'sysmon' AS source,
  "EventCode" AS source_detail,
  "Computer" AS host,
  CAST(NULL AS VARCHAR) AS process_authentihash,
  "CommandLine" AS process_cmd,
  CAST(NULL AS DOUBLE) AS process_cpu_load,
  "CurrentDirectory" AS process_cwd,
  "Image" AS process_image,
  CAST(NULL AS VARCHAR) AS process_image_company,
  CAST(NULL AS VARCHAR) AS process_image_description,
  CAST(NULL AS VARCHAR) AS process_image_file_version,
  CAST(NULL AS VARCHAR) AS process_image_product,
  "IMPHASH" AS process_imphash,
  CAST(NULL AS VARCHAR) AS process_integrity,
  CAST(NULL AS VARCHAR) AS process_is_hidden,
  CAST(NULL AS VARCHAR) AS process_is_rare,
  CAST(NULL AS VARCHAR) AS process_logon_guid,
  "ProcessGuid" AS process_guid,
  "MD5" AS process_md5,
  CAST(NULL AS DOUBLE) AS process_mem_used,
  CAST(NULL AS VARCHAR) AS process_name,
  CAST(NULL AS VARCHAR) AS process_os,
  "ParentCommandLine" AS process_parent_cmd,
  CAST(NULL AS VARCHAR) AS process_parent_cwd,
  "ParentImage" AS process_parent_image,
  "ParentProcessGuid" AS process_parent_guid,
  CAST(NULL AS VARCHAR) AS process_parent_md5,
  CAST(NULL AS VARCHAR) AS process_parent_name,
  CAST(NULL AS VARCHAR) AS process_parent_path,
  CAST(NULL AS VARCHAR) AS process_parent_sha1,
  CAST(NULL AS VARCHAR) AS process_parent_sha256,
  CAST(NULL AS VARCHAR) AS process_path,
  CAST(NULL AS VARCHAR) AS process_pgid,
  "ProcessId" AS process_pid,
  "ParentProcessId" AS process_ppid,
  CAST(NULL AS VARCHAR) AS process_priority,
  "SHA1" AS process_sha1,
  "SHA256" AS process_sha256,
  CAST(NULL AS TIMESTAMP) AS process_start,
  CAST(NULL AS VARCHAR) AS process_term_sess_id,
  CAST(NULL AS VARCHAR) AS process_threadid,
  CAST(NULL AS VARCHAR) AS process_title,
  "SecurityID" AS process_uid,
  CAST(NULL AS VARCHAR) AS process_auid,
  CAST(NULL AS INTEGER) AS process_uptime,
  "User" AS process_user,
  "Level" AS process_level
FROM f WHERE "EventCode" = '1'
) batch
