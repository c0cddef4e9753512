WITH idx AS (
  SELECT process_guid, process_parent_guid, time, host, process_user, process_image, process_cmd,
         process_parent_image, process_parent_cmd
  FROM process_launches WHERE process_guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY process_guid ORDER BY time ASC NULLS LAST, process_cmd ASC NULLS LAST,
      process_parent_guid NULLS FIRST, host NULLS FIRST, process_user NULLS FIRST, process_image NULLS FIRST,
      process_parent_image NULLS FIRST, process_parent_cmd NULLS FIRST) = 1),
seeds AS (SELECT DISTINCT target_guid AS seed_guid FROM investigations WHERE target_guid IS NOT NULL),
known AS (SELECT s.seed_guid, i.* FROM seeds s JOIN idx i ON i.process_guid = s.seed_guid)
SELECT DISTINCT p.seed_guid, 'child' AS relation, i.process_guid, i.time, i.host, i.process_image, i.process_cmd, i.process_parent_guid, i.process_parent_cmd FROM (SELECT k.seed_guid, c.process_guid AS guid FROM known k JOIN idx c ON c.process_parent_guid = k.seed_guid) p JOIN idx i ON i.process_guid = p.guid
