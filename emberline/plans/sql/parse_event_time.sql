WITH j AS (
  SELECT source_file, line_no, try_cast(line AS JSON) AS js,
    regexp_extract(source_file, 'layout-(v[0-9]+)', 1) AS layout
  FROM sysmon_lines
),
t AS (
  SELECT source_file, line_no, CASE WHEN layout = 'v1' THEN json_extract_string(js, '$.result._time') ELSE json_extract_string(js, '$._time') END AS raw_time
  FROM j WHERE json_type(js) = 'OBJECT'
)
SELECT source_file, line_no, raw_time,
  CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} (UTC|MST|PST|EST)')
    THEN try_strptime(substr(raw_time, 1, 19), '%Y-%m-%d %H:%M:%S')
      - to_hours(CASE substr(raw_time, 25) WHEN 'UTC' THEN 0 WHEN 'MST' THEN -7 WHEN 'PST' THEN -8 WHEN 'EST' THEN -5 END) END AS time
FROM t WHERE raw_time IS NOT NULL
