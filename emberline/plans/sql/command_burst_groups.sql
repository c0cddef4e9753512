SELECT to_timestamp(floor(epoch(time) / 300) * 300) AS time,
  to_timestamp(floor(epoch(time) / 300) * 300 + 300) AS window_end, host, count(*) AS count,
  list_sort(list_distinct(list(process_image))) AS unique_processes,
  list_sort(list_distinct(list(process_cmd))) AS unique_cmd_lines
FROM process_launches WHERE time IS NOT NULL AND (suffix(process_image, 'arp.exe') OR suffix(process_image, 'at.exe') OR suffix(process_image, 'attrib.exe') OR suffix(process_image, 'cscript.exe') OR suffix(process_image, 'dsquery.exe') OR suffix(process_image, 'hostname.exe') OR suffix(process_image, 'ipconfig.exe') OR suffix(process_image, 'mimikatz.exe') OR suffix(process_image, 'nbstat.exe') OR suffix(process_image, 'net.exe') OR suffix(process_image, 'netsh.exe') OR suffix(process_image, 'nslookup.exe') OR suffix(process_image, 'ping.exe') OR suffix(process_image, 'quser.exe') OR suffix(process_image, 'qwinsta.exe') OR suffix(process_image, 'reg.exe') OR suffix(process_image, 'runas.exe') OR suffix(process_image, 'sc.exe') OR suffix(process_image, 'schtasks.exe') OR suffix(process_image, 'ssh.exe') OR suffix(process_image, 'systeminfo.exe') OR suffix(process_image, 'taskkill.exe') OR suffix(process_image, 'telnet.exe') OR suffix(process_image, 'tracert.exe') OR suffix(process_image, 'wscript.exe') OR suffix(process_image, 'xcopy.exe'))
GROUP BY 1, 2, 3
