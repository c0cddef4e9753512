"""The scheduled run: from new collector files to alerts and run records.

Every run loads the files that arrived since the last one, applies all rules
to the whole history and brings the stored tables up to date. A run without
new files changes nothing but the run records.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import health
from emberline.operators.detections import REVIEW_PERIOD_START, detection_run_metrics, run_detections
from emberline.plans.storage import store_findings
from emberline.session import cut_lineage, ensure_utc
from emberline.sinks import tables as sink
from emberline.sources import sysmon
from emberline.streaming import jobs

# Where run records file each kind of rule.
EXPERIMENTS = "/detections/process-launch/"


class CollectorTables(NamedTuple):
    """Catalog names of the tables that a scheduled run keeps up to date."""

    launches: str
    signals: str
    alerts: str
    vertices: str
    edges: str
    runs: str
    health: str


def run_records(metrics: DataFrame, run: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One tracker record per rule, from its counts: run id, times, status, tags and metrics."""
    kind = F.when(F.col("analytic_type") == "Signature", "signatures").otherwise("behavioural")
    return metrics.select(
        F.md5(F.concat_ws("|", F.lit(run), "detection_name")).alias("run_id"),
        F.concat(F.lit(EXPERIMENTS), kind).alias("experiment"), F.lit("FINISHED").alias("status"),
        F.lit(start).alias("start_time"), F.lit(end).alias("end_time"),
        F.create_map(F.lit("analytic_type"), "analytic_type", F.lit("mode"), "mode",
                     F.lit("run.name"), "detection_name").alias("tags"),
        F.create_map(F.lit("incoming_events"), F.col("incoming_events").cast("double"),
                     F.lit("alerts"), F.col("alerts").cast("double")).alias("metrics"))


def collector_run(spark: SparkSession, folder: str, tables: CollectorTables, root: str,
                  archive: DataFrame | None = None, period_start: str = REVIEW_PERIOD_START) -> DataFrame:
    """Load new collector files below ``folder``, run every rule, update all tables; returns the alerts.

    ``root`` is the job's own shared folder: it keeps the memory of loaded
    files and the table versions, so give every run the same. ``archive``
    holds launches stored elsewhere, which the rules see too and the job never
    copies. If a run fails, the next one takes up where it stopped.
    """
    ensure_utc(spark)
    start = dt.datetime.now(dt.timezone.utc)
    if not sink.table_exists(spark, tables.launches):
        sink.create_launch_table(spark, tables.launches, f"{root}/launches", by_load=True)
    jobs.start_ingest(sysmon.read_collector_files(spark.readStream, folder), tables.launches,
                      f"{root}/loaded-files").awaitTermination()
    history = sink.read_launch_table(spark, tables.launches)
    if archive is not None:
        history = archive.select(*history.columns).unionByName(history)

    # Stored, the findings serve both the signals and the run records.
    findings = cut_lineage(run_detections(history, period_start))
    alerts = store_findings(spark, findings, tables.signals, tables.alerts, tables.vertices, tables.edges, root)
    metrics = cut_lineage(detection_run_metrics(history, findings, period_start=period_start))
    records = run_records(metrics, uuid.uuid4().hex, start, dt.datetime.now(dt.timezone.utc))
    writer = records.write.mode("append").format("parquet")
    if not sink.table_exists(spark, tables.runs):
        writer = writer.option("path", f"{root}/runs")
    writer.saveAsTable(tables.runs)
    sink.upsert_table_by_precedence(spark, tables.health, health.flatten_runs(records), ["run_id"],
                                    health.run_precedence(), f"{root}/health")
    return alerts
