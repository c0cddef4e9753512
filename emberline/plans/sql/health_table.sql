SELECT * FROM (SELECT run_id, experiment, status, start_time, end_time,
  tags['analytic_type'] AS analytic_type, tags['mode'] AS mode, tags['run.name'] AS run_name,
  CAST(metrics['alerts'] AS DOUBLE) AS alerts, CAST(metrics['incoming_events'] AS DOUBLE) AS incoming_events,
  CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT) AS duration_seconds
FROM detection_runs) f
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY end_time IS NOT NULL DESC, end_time DESC NULLS LAST,
  experiment DESC NULLS LAST, status DESC NULLS LAST, start_time DESC NULLS LAST, analytic_type DESC NULLS LAST,
  mode DESC NULLS LAST, run_name DESC NULLS LAST, alerts DESC NULLS LAST, incoming_events DESC NULLS LAST) = 1
