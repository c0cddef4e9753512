SELECT host, process_user, process_image, process_cmd, count(*) AS count, min(time) AS firstTime,
  max(time) AS lastTime, CAST(length(process_cmd) AS INTEGER) AS process_cmd_length
FROM process_launches
WHERE process_cmd IS NOT NULL AND process_image IS NOT NULL
  AND NOT suffix(process_image, 'chrome.exe') AND NOT suffix(process_image, 'firefox.exe')
GROUP BY 1, 2, 3, 4
