SELECT time, host, process_guid, process_user, process_image, process_cmd, process_parent_image FROM process_launches WHERE suffix(process_image, 'powershell.exe') AND (
  (contains(process_cmd, '-NoP') AND contains(process_cmd, '-NonI') AND contains(process_cmd, '-enc')
   AND regexp_matches(process_cmd, '-W\s*Hidden'))
  OR (contains(process_cmd, '-s') AND contains(process_cmd, '-NoLogo') AND contains(process_cmd, '-NoProfile')))
