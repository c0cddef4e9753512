SELECT feature, lo AS value FROM (SELECT 'duration' AS feature, CAST(min(duration) AS DOUBLE) AS lo, CAST(max(duration) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'src_bytes' AS feature, CAST(min(src_bytes) AS DOUBLE) AS lo, CAST(max(src_bytes) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_bytes' AS feature, CAST(min(dst_bytes) AS DOUBLE) AS lo, CAST(max(dst_bytes) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'wrong_fragment' AS feature, CAST(min(wrong_fragment) AS DOUBLE) AS lo, CAST(max(wrong_fragment) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'urgent' AS feature, CAST(min(urgent) AS DOUBLE) AS lo, CAST(max(urgent) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'hot' AS feature, CAST(min(hot) AS DOUBLE) AS lo, CAST(max(hot) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_failed_logins' AS feature, CAST(min(num_failed_logins) AS DOUBLE) AS lo, CAST(max(num_failed_logins) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_compromised' AS feature, CAST(min(num_compromised) AS DOUBLE) AS lo, CAST(max(num_compromised) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_root' AS feature, CAST(min(num_root) AS DOUBLE) AS lo, CAST(max(num_root) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_file_creations' AS feature, CAST(min(num_file_creations) AS DOUBLE) AS lo, CAST(max(num_file_creations) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_shells' AS feature, CAST(min(num_shells) AS DOUBLE) AS lo, CAST(max(num_shells) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_access_files' AS feature, CAST(min(num_access_files) AS DOUBLE) AS lo, CAST(max(num_access_files) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'num_outbound_cmds' AS feature, CAST(min(num_outbound_cmds) AS DOUBLE) AS lo, CAST(max(num_outbound_cmds) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'count' AS feature, CAST(min(count) AS DOUBLE) AS lo, CAST(max(count) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'srv_count' AS feature, CAST(min(srv_count) AS DOUBLE) AS lo, CAST(max(srv_count) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'serror_rate' AS feature, CAST(min(serror_rate) AS DOUBLE) AS lo, CAST(max(serror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'srv_serror_rate' AS feature, CAST(min(srv_serror_rate) AS DOUBLE) AS lo, CAST(max(srv_serror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'rerror_rate' AS feature, CAST(min(rerror_rate) AS DOUBLE) AS lo, CAST(max(rerror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'srv_rerror_rate' AS feature, CAST(min(srv_rerror_rate) AS DOUBLE) AS lo, CAST(max(srv_rerror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'same_srv_rate' AS feature, CAST(min(same_srv_rate) AS DOUBLE) AS lo, CAST(max(same_srv_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'diff_srv_rate' AS feature, CAST(min(diff_srv_rate) AS DOUBLE) AS lo, CAST(max(diff_srv_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'srv_diff_host_rate' AS feature, CAST(min(srv_diff_host_rate) AS DOUBLE) AS lo, CAST(max(srv_diff_host_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_count' AS feature, CAST(min(dst_host_count) AS DOUBLE) AS lo, CAST(max(dst_host_count) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_srv_count' AS feature, CAST(min(dst_host_srv_count) AS DOUBLE) AS lo, CAST(max(dst_host_srv_count) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_same_srv_rate' AS feature, CAST(min(dst_host_same_srv_rate) AS DOUBLE) AS lo, CAST(max(dst_host_same_srv_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_diff_srv_rate' AS feature, CAST(min(dst_host_diff_srv_rate) AS DOUBLE) AS lo, CAST(max(dst_host_diff_srv_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_same_src_port_rate' AS feature, CAST(min(dst_host_same_src_port_rate) AS DOUBLE) AS lo, CAST(max(dst_host_same_src_port_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_srv_diff_host_rate' AS feature, CAST(min(dst_host_srv_diff_host_rate) AS DOUBLE) AS lo, CAST(max(dst_host_srv_diff_host_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_serror_rate' AS feature, CAST(min(dst_host_serror_rate) AS DOUBLE) AS lo, CAST(max(dst_host_serror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_srv_serror_rate' AS feature, CAST(min(dst_host_srv_serror_rate) AS DOUBLE) AS lo, CAST(max(dst_host_srv_serror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_rerror_rate' AS feature, CAST(min(dst_host_rerror_rate) AS DOUBLE) AS lo, CAST(max(dst_host_rerror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train'
UNION ALL
SELECT 'dst_host_srv_rerror_rate' AS feature, CAST(min(dst_host_srv_rerror_rate) AS DOUBLE) AS lo, CAST(max(dst_host_srv_rerror_rate) AS DOUBLE) AS hi FROM connections WHERE split = 'train') c WHERE lo IS NOT NULL AND lo = hi
