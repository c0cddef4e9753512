"""Table schemas shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, I, L = T.StringType(), T.TimestampType(), T.DoubleType(), T.IntegerType(), T.LongType()

# The 48-column process-launch schema, in stored column order. Only the
# columns the collector fills are populated; the rest stay NULL.
LAUNCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("time", TS), ("source", S), ("source_detail", S), ("host", S),
    ("process_authentihash", S), ("process_cmd", S), ("process_cpu_load", D),
    ("process_cwd", S), ("process_image", S), ("process_image_company", S),
    ("process_image_description", S), ("process_image_file_version", S),
    ("process_image_product", S), ("process_imphash", S), ("process_integrity", S),
    ("process_is_hidden", S), ("process_is_rare", S), ("process_logon_guid", S),
    ("process_guid", S), ("process_md5", S), ("process_mem_used", D),
    ("process_name", S), ("process_os", S), ("process_parent_cmd", S),
    ("process_parent_cwd", S), ("process_parent_image", S), ("process_parent_guid", S),
    ("process_parent_md5", S), ("process_parent_name", S), ("process_parent_path", S),
    ("process_parent_sha1", S), ("process_parent_sha256", S), ("process_path", S),
    ("process_pgid", S), ("process_pid", S), ("process_ppid", S), ("process_priority", S),
    ("process_sha1", S), ("process_sha256", S), ("process_start", TS),
    ("process_term_sess_id", S), ("process_threadid", S), ("process_title", S),
    ("process_uid", S), ("process_auid", S), ("process_uptime", I), ("process_user", S),
    ("process_level", S),
]
LAUNCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LAUNCH_COLUMNS])
LAUNCH_COLUMN_NAMES = [n for n, _ in LAUNCH_COLUMNS]

# One finding: a rule firing once.
FINDING_SCHEMA = T.StructType([
    T.StructField("time", TS), T.StructField("object", S), T.StructField("risk_score", I),
    T.StructField("detection_name", S), T.StructField("description", S),
    T.StructField("json_detail", S), T.StructField("mitre", S), T.StructField("evidence_key", S),
])
FINDING_COLUMNS = FINDING_SCHEMA.fieldNames()

REFERENCE_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", S), T.StructField("kind", S), T.StructField("url", S)]))

# A finding with an id and resolved references, keyed by signal_id.
SIGNAL_COLUMNS = ["signal_id", "time", "object", "detection_name", "description",
                  "risk_score", "json_detail", "references", "evidence_key"]

# The roll-up of signals per object, keyed by object.
ALERT_COLUMNS = ["alert_id", "object", "earliest", "latest", "total_risk",
                 "signal_ids", "reference_ids", "detection_names"]

# Columns shown for a launch in hunting results.
HUNT_COLUMNS = ["time", "host", "process_guid", "process_user", "process_image",
                "process_cmd", "process_parent_image"]

# Columns of a process vertex in lineage results.
FAMILY_COLUMNS = ["seed_guid", "relation", "process_guid", "time", "host", "process_image",
                  "process_cmd", "process_parent_guid", "process_parent_cmd"]

# Labelled network connection records: 41 features, the fine label and one
# unused column, in file order.
CONNECTION_FEATURES: list[tuple[str, T.DataType]] = [
    ("duration", L), ("protocol_type", S), ("service", S), ("flag", S),
    ("src_bytes", L), ("dst_bytes", L), ("land", I), ("wrong_fragment", L),
    ("urgent", L), ("hot", L), ("num_failed_logins", L), ("logged_in", I),
    ("num_compromised", L), ("root_shell", I), ("su_attempted", I), ("num_root", L),
    ("num_file_creations", L), ("num_shells", L), ("num_access_files", L),
    ("num_outbound_cmds", L), ("is_host_login", I), ("is_guest_login", I),
    ("count", L), ("srv_count", L), ("serror_rate", D), ("srv_serror_rate", D),
    ("rerror_rate", D), ("srv_rerror_rate", D), ("same_srv_rate", D), ("diff_srv_rate", D),
    ("srv_diff_host_rate", D), ("dst_host_count", L), ("dst_host_srv_count", L),
    ("dst_host_same_srv_rate", D), ("dst_host_diff_srv_rate", D),
    ("dst_host_same_src_port_rate", D), ("dst_host_srv_diff_host_rate", D),
    ("dst_host_serror_rate", D), ("dst_host_srv_serror_rate", D),
    ("dst_host_rerror_rate", D), ("dst_host_srv_rerror_rate", D),
]
CONNECTION_FILE_COLUMNS = CONNECTION_FEATURES + [("attack_type", S), ("success_pred", I)]
CONNECTION_FILE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CONNECTION_FILE_COLUMNS])
FEATURE_NAMES = [n for n, _ in CONNECTION_FEATURES]

NOMINAL_FEATURES = ["protocol_type", "service", "flag"]
BINARY_FEATURES = ["land", "logged_in", "root_shell", "su_attempted", "is_host_login",
                   "is_guest_login"]
NUMERIC_FEATURES = [n for n in FEATURE_NAMES
                    if n not in NOMINAL_FEATURES and n not in BINARY_FEATURES]
