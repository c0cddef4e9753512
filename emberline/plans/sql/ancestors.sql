WITH idx AS (
  SELECT process_guid, process_parent_guid, time, host, process_user, process_image, process_cmd,
         process_parent_image, process_parent_cmd
  FROM process_launches WHERE process_guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY process_guid ORDER BY time ASC NULLS LAST, process_cmd ASC NULLS LAST,
      process_parent_guid NULLS FIRST, host NULLS FIRST, process_user NULLS FIRST, process_image NULLS FIRST,
      process_parent_image NULLS FIRST, process_parent_cmd NULLS FIRST) = 1),
seeds AS (SELECT DISTINCT target_guid AS seed_guid FROM investigations WHERE target_guid IS NOT NULL),
known AS (SELECT s.seed_guid, i.* FROM seeds s JOIN idx i ON i.process_guid = s.seed_guid)
SELECT seed_guid, 'parent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) x
UNION ALL
SELECT seed_guid, 'grandparent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT a1.seed_guid, a.* FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1 JOIN idx a ON a.process_guid = a1.process_parent_guid) x
UNION ALL
SELECT seed_guid, 'great_grandparent' AS relation, process_guid, time, host, process_image, process_cmd, process_parent_guid, process_parent_cmd FROM (SELECT a2.seed_guid, a.* FROM (SELECT a1.seed_guid, a.* FROM (SELECT k.seed_guid, a.* FROM known k JOIN idx a ON a.process_guid = k.process_parent_guid) a1 JOIN idx a ON a.process_guid = a1.process_parent_guid) a2 JOIN idx a ON a.process_guid = a2.process_parent_guid) x
