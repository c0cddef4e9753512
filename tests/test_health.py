"""Run-record health: merging repeated exports and summarizing per rule."""

import datetime as dt

from emberline.operators import health
from emberline.plans.health import detection_run_metrics

RUN_SCHEMA = ("run_id string, experiment string, status string, start_time timestamp, "
              "end_time timestamp, tags map<string,string>, metrics map<string,double>")


def at(text):
    return dt.datetime.fromisoformat(text)


def test_summary_counts_states_and_guards_the_ratio(spark):
    tags = {"run.name": "rule-a", "mode": "production"}
    rows = [
        # run 1 exported first as running, then as finished: counted once, finished
        ("r1", "exp/sig", "RUNNING", at("2026-02-01 00:00:00"), None, tags, {"incoming_events": 10.0}),
        ("r1", "exp/sig", "FINISHED", at("2026-02-01 00:00:00"), at("2026-02-01 00:00:30"), tags,
         {"incoming_events": 10.0, "alerts": 2.0}),
        ("r2", "exp/sig", "FAILED", at("2026-02-02 00:00:00"), at("2026-02-02 00:01:30"), tags,
         {"incoming_events": 0.0, "alerts": 0.0}),
        ("r3", "exp/sig", "RUNNING", at("2026-02-03 00:00:00"), None, tags, {}),
        # a rule that never read an event gets no ratio
        ("r4", "exp/beh", "FINISHED", at("2026-02-03 00:00:00"), at("2026-02-03 00:00:05"),
         {"run.name": "rule-b"}, {"incoming_events": 0.0, "alerts": 0.0}),
    ]
    runs = spark.createDataFrame(rows, RUN_SCHEMA)
    out = {r["run_name"]: r for r in
           health.health_summary(health.health_table(health.flatten_runs(runs))).collect()}
    a, b = out["rule-a"], out["rule-b"]
    assert (a["runs"], a["finished"], a["failed"], a["running"], a["killed"]) == (3, 1, 1, 1, 0)
    assert a["mean_duration_seconds"] == 60.0 and a["max_duration_seconds"] == 90
    assert a["incoming_events"] == 10.0 and a["alerts"] == 2.0 and a["alerts_per_event"] == 0.2
    assert b["mode"] is None and b["alerts_per_event"] is None and b["runs"] == 1


def test_runs_table_keeps_every_run(spark, data_root):
    folder = str(data_root / "sf0.001")
    name = "runs_" + dt.datetime.now().strftime("%H%M%S%f")
    first = detection_run_metrics(spark, folder, name).count()
    assert first == 8
    assert detection_run_metrics(spark, folder, name).count() == 2 * first
