WITH idx AS (
  SELECT process_guid, process_parent_guid, time, host, process_user, process_image, process_cmd,
         process_parent_image, process_parent_cmd
  FROM process_launches WHERE process_guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY process_guid ORDER BY time ASC NULLS LAST, process_cmd ASC NULLS LAST,
      process_parent_guid NULLS FIRST, host NULLS FIRST, process_user NULLS FIRST, process_image NULLS FIRST,
      process_parent_image NULLS FIRST, process_parent_cmd NULLS FIRST) = 1),
seeds AS (SELECT DISTINCT process_guid AS seed_guid FROM (SELECT time, host, process_guid, process_user, process_image, process_cmd, process_parent_image FROM process_launches WHERE suffix(process_image, 'powershell.exe') AND (
  (contains(process_cmd, '-NoP') AND contains(process_cmd, '-NonI') AND contains(process_cmd, '-enc')
   AND regexp_matches(process_cmd, '-W\s*Hidden'))
  OR (contains(process_cmd, '-s') AND contains(process_cmd, '-NoLogo') AND contains(process_cmd, '-NoProfile')))) h WHERE process_guid IS NOT NULL),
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
