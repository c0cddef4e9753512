SELECT run_id, experiment, status, start_time, end_time,
  tags['analytic_type'] AS analytic_type, tags['mode'] AS mode, tags['run.name'] AS run_name,
  CAST(metrics['alerts'] AS DOUBLE) AS alerts, CAST(metrics['incoming_events'] AS DOUBLE) AS incoming_events,
  CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT) AS duration_seconds
FROM detection_runs
