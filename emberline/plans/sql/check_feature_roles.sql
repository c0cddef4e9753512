SELECT 'duration' AS feature, 'numeric' AS role, count(*) FILTER (WHERE duration IS NULL) AS nulls, CAST(min(duration) AS DOUBLE) AS min, CAST(max(duration) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'protocol_type' AS feature, 'nominal' AS role, count(*) FILTER (WHERE protocol_type IS NULL) AS nulls, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'service' AS feature, 'nominal' AS role, count(*) FILTER (WHERE service IS NULL) AS nulls, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'flag' AS feature, 'nominal' AS role, count(*) FILTER (WHERE flag IS NULL) AS nulls, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'src_bytes' AS feature, 'numeric' AS role, count(*) FILTER (WHERE src_bytes IS NULL) AS nulls, CAST(min(src_bytes) AS DOUBLE) AS min, CAST(max(src_bytes) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_bytes' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_bytes IS NULL) AS nulls, CAST(min(dst_bytes) AS DOUBLE) AS min, CAST(max(dst_bytes) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'land' AS feature, 'binary' AS role, count(*) FILTER (WHERE land IS NULL) AS nulls, CAST(min(land) AS DOUBLE) AS min, CAST(max(land) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE land IS NOT NULL AND land NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'wrong_fragment' AS feature, 'numeric' AS role, count(*) FILTER (WHERE wrong_fragment IS NULL) AS nulls, CAST(min(wrong_fragment) AS DOUBLE) AS min, CAST(max(wrong_fragment) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'urgent' AS feature, 'numeric' AS role, count(*) FILTER (WHERE urgent IS NULL) AS nulls, CAST(min(urgent) AS DOUBLE) AS min, CAST(max(urgent) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'hot' AS feature, 'numeric' AS role, count(*) FILTER (WHERE hot IS NULL) AS nulls, CAST(min(hot) AS DOUBLE) AS min, CAST(max(hot) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_failed_logins' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_failed_logins IS NULL) AS nulls, CAST(min(num_failed_logins) AS DOUBLE) AS min, CAST(max(num_failed_logins) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'logged_in' AS feature, 'binary' AS role, count(*) FILTER (WHERE logged_in IS NULL) AS nulls, CAST(min(logged_in) AS DOUBLE) AS min, CAST(max(logged_in) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE logged_in IS NOT NULL AND logged_in NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_compromised' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_compromised IS NULL) AS nulls, CAST(min(num_compromised) AS DOUBLE) AS min, CAST(max(num_compromised) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'root_shell' AS feature, 'binary' AS role, count(*) FILTER (WHERE root_shell IS NULL) AS nulls, CAST(min(root_shell) AS DOUBLE) AS min, CAST(max(root_shell) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE root_shell IS NOT NULL AND root_shell NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'su_attempted' AS feature, 'binary' AS role, count(*) FILTER (WHERE su_attempted IS NULL) AS nulls, CAST(min(su_attempted) AS DOUBLE) AS min, CAST(max(su_attempted) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE su_attempted IS NOT NULL AND su_attempted NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_root' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_root IS NULL) AS nulls, CAST(min(num_root) AS DOUBLE) AS min, CAST(max(num_root) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_file_creations' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_file_creations IS NULL) AS nulls, CAST(min(num_file_creations) AS DOUBLE) AS min, CAST(max(num_file_creations) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_shells' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_shells IS NULL) AS nulls, CAST(min(num_shells) AS DOUBLE) AS min, CAST(max(num_shells) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_access_files' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_access_files IS NULL) AS nulls, CAST(min(num_access_files) AS DOUBLE) AS min, CAST(max(num_access_files) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'num_outbound_cmds' AS feature, 'numeric' AS role, count(*) FILTER (WHERE num_outbound_cmds IS NULL) AS nulls, CAST(min(num_outbound_cmds) AS DOUBLE) AS min, CAST(max(num_outbound_cmds) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'is_host_login' AS feature, 'binary' AS role, count(*) FILTER (WHERE is_host_login IS NULL) AS nulls, CAST(min(is_host_login) AS DOUBLE) AS min, CAST(max(is_host_login) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE is_host_login IS NOT NULL AND is_host_login NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'is_guest_login' AS feature, 'binary' AS role, count(*) FILTER (WHERE is_guest_login IS NULL) AS nulls, CAST(min(is_guest_login) AS DOUBLE) AS min, CAST(max(is_guest_login) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE is_guest_login IS NOT NULL AND is_guest_login NOT IN (0, 1)) AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'count' AS feature, 'numeric' AS role, count(*) FILTER (WHERE count IS NULL) AS nulls, CAST(min(count) AS DOUBLE) AS min, CAST(max(count) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'srv_count' AS feature, 'numeric' AS role, count(*) FILTER (WHERE srv_count IS NULL) AS nulls, CAST(min(srv_count) AS DOUBLE) AS min, CAST(max(srv_count) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'serror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE serror_rate IS NULL) AS nulls, CAST(min(serror_rate) AS DOUBLE) AS min, CAST(max(serror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'srv_serror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE srv_serror_rate IS NULL) AS nulls, CAST(min(srv_serror_rate) AS DOUBLE) AS min, CAST(max(srv_serror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'rerror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE rerror_rate IS NULL) AS nulls, CAST(min(rerror_rate) AS DOUBLE) AS min, CAST(max(rerror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'srv_rerror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE srv_rerror_rate IS NULL) AS nulls, CAST(min(srv_rerror_rate) AS DOUBLE) AS min, CAST(max(srv_rerror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'same_srv_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE same_srv_rate IS NULL) AS nulls, CAST(min(same_srv_rate) AS DOUBLE) AS min, CAST(max(same_srv_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'diff_srv_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE diff_srv_rate IS NULL) AS nulls, CAST(min(diff_srv_rate) AS DOUBLE) AS min, CAST(max(diff_srv_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'srv_diff_host_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE srv_diff_host_rate IS NULL) AS nulls, CAST(min(srv_diff_host_rate) AS DOUBLE) AS min, CAST(max(srv_diff_host_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_count' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_count IS NULL) AS nulls, CAST(min(dst_host_count) AS DOUBLE) AS min, CAST(max(dst_host_count) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_srv_count' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_srv_count IS NULL) AS nulls, CAST(min(dst_host_srv_count) AS DOUBLE) AS min, CAST(max(dst_host_srv_count) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_same_srv_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_same_srv_rate IS NULL) AS nulls, CAST(min(dst_host_same_srv_rate) AS DOUBLE) AS min, CAST(max(dst_host_same_srv_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_diff_srv_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_diff_srv_rate IS NULL) AS nulls, CAST(min(dst_host_diff_srv_rate) AS DOUBLE) AS min, CAST(max(dst_host_diff_srv_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_same_src_port_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_same_src_port_rate IS NULL) AS nulls, CAST(min(dst_host_same_src_port_rate) AS DOUBLE) AS min, CAST(max(dst_host_same_src_port_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_srv_diff_host_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_srv_diff_host_rate IS NULL) AS nulls, CAST(min(dst_host_srv_diff_host_rate) AS DOUBLE) AS min, CAST(max(dst_host_srv_diff_host_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_serror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_serror_rate IS NULL) AS nulls, CAST(min(dst_host_serror_rate) AS DOUBLE) AS min, CAST(max(dst_host_serror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_srv_serror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_srv_serror_rate IS NULL) AS nulls, CAST(min(dst_host_srv_serror_rate) AS DOUBLE) AS min, CAST(max(dst_host_srv_serror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_rerror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_rerror_rate IS NULL) AS nulls, CAST(min(dst_host_rerror_rate) AS DOUBLE) AS min, CAST(max(dst_host_rerror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
UNION ALL
SELECT 'dst_host_srv_rerror_rate' AS feature, 'numeric' AS role, count(*) FILTER (WHERE dst_host_srv_rerror_rate IS NULL) AS nulls, CAST(min(dst_host_srv_rerror_rate) AS DOUBLE) AS min, CAST(max(dst_host_srv_rerror_rate) AS DOUBLE) AS max, CAST(0 AS BIGINT) AS out_of_range FROM connections
