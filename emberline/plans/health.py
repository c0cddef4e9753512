"""Detection-health jobs over exported run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import health
from emberline.operators.detections import REVIEW_PERIOD_START, detection_run_metrics as metrics
from emberline.plans.storage import unique_name
from emberline.session import ensure_utc, scratch_path
from emberline.sinks import tables as sink
from emberline.sources.tables import launches as read_launches
from emberline.sources.tables import read_table


def flatten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return health.flatten_runs(read_table(spark, data_dir, "detection_runs"))


def health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural, then signature run records upserted into one health table."""
    flat = flatten_runs(spark, data_dir)
    root = scratch_path(spark, "health")
    name = unique_name("detection_health")
    behavioural = flat.where(~F.col("experiment").contains("signature"))
    signature = flat.where(F.col("experiment").contains("signature"))
    for runs in (behavioural, signature):
        sink.upsert_table_by_precedence(spark, name, runs, ["run_id"],
                                        health.run_precedence(), root)
    return spark.table(name).select(*health.RUN_COLUMNS)


def detection_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each rule's runs went, from the run records merged one row per run."""
    ensure_utc(spark)
    runs = health.health_table(health.flatten_runs(read_table(spark, data_dir, "detection_runs")))
    return health.health_summary(runs)


def detection_run_metrics(spark: SparkSession, data_dir: str, runs_table: str | None = None) -> DataFrame:
    """Append one run record per rule to ``runs_table`` and return all of its records.

    The table is created on first use; without a name, a new one is used.
    """
    ensure_utc(spark)
    records = metrics(read_launches(spark, data_dir), mode="production",
                      period_start=REVIEW_PERIOD_START)
    name = runs_table or unique_name("detection_runs")
    writer = records.withColumn("recorded_at", F.current_timestamp()).write.mode("append").format("parquet")
    if not sink.table_exists(spark, name):
        writer = writer.option("path", scratch_path(spark, "runs"))
    writer.saveAsTable(name)
    return spark.table(name).select(*records.columns)
