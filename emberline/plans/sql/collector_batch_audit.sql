WITH lines AS (
    SELECT source_file, line,
           regexp_matches(source_file, 'layout-v1') AS nested,
           json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS is_object,
           count(*) OVER (PARTITION BY line) AS copies
    FROM sysmon_lines
), parsed AS (
    SELECT source_file, copies, coalesce(is_object, false) AS is_object,
           CASE WHEN is_object THEN line END AS record, nested
    FROM lines
), kinds AS (
    SELECT source_file, copies, is_object,
           coalesce(CASE WHEN nested THEN json_extract(record, '$.result.EventCode')
                         ELSE json_extract(record, '$.EventCode') END = '"1"', false) AS is_launch,
           CASE WHEN nested THEN json_extract_string(record, '$.result._time')
                ELSE json_extract_string(record, '$._time') END AS raw_time
    FROM parsed
)
SELECT source_file, count(*) AS lines, count(*) FILTER (is_launch) AS launches,
       count(*) FILTER (is_object AND NOT is_launch) AS other_events,
       count(*) FILTER (NOT is_object) AS rejected,
       count(*) FILTER (is_launch AND NOT coalesce(regexp_full_match(
           raw_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} (UTC|MST|PST|EST)')
           AND try_cast(left(raw_time, 23) AS TIMESTAMP) IS NOT NULL, false)) AS untimed_launches,
       count(*) FILTER (is_object AND copies > 1) AS repeated_lines
FROM kinds
GROUP BY source_file
