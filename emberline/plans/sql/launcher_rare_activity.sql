SELECT r.*, CAST(timezone('UTC', r.time) AS DATE) AS day FROM (SELECT time, host, process_guid, process_user, process_image, process_cmd, process_parent_image FROM process_launches
WHERE process_cmd IS NOT NULL AND process_image IS NOT NULL
  AND process_cmd NOT IN (SELECT process_cmd FROM (SELECT process_cmd, launches, CAST(rank AS INTEGER) AS rank FROM (
  SELECT process_cmd, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, process_cmd ASC) AS rank
  FROM process_launches WHERE process_cmd IS NOT NULL GROUP BY process_cmd) t WHERE rank <= 500) c)
  AND process_image NOT IN (SELECT process_image FROM (SELECT process_image, launches, CAST(rank AS INTEGER) AS rank FROM (
  SELECT process_image, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, process_image ASC) AS rank
  FROM process_launches WHERE process_image IS NOT NULL GROUP BY process_image) t WHERE rank <= 20) i)) r
WHERE (r.host, CAST(timezone('UTC', r.time) AS DATE)) IN (
  SELECT host, CAST(timezone('UTC', time) AS DATE) FROM process_launches WHERE suffix(process_image, 'powershell.exe') AND (
  (contains(process_cmd, '-NoP') AND contains(process_cmd, '-NonI') AND contains(process_cmd, '-enc')
   AND regexp_matches(process_cmd, '-W\s*Hidden'))
  OR (contains(process_cmd, '-s') AND contains(process_cmd, '-NoLogo') AND contains(process_cmd, '-NoProfile'))))
