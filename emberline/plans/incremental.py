"""Scheduled and streaming runs of the rules on the newest data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import signatures as sig
from emberline.operators.hunting import between
from emberline.plans.storage import unique_name
from emberline.schemas import LAUNCH_COLUMN_NAMES, SIGNAL_COLUMNS
from emberline.session import ensure_utc, scratch_path
from emberline.sinks import tables as sink
from emberline.sources.tables import launches as read_launches
from emberline.sources.tables import read_table, table_path
from emberline.streaming import jobs

# The as-of time and trailing period of a scheduled rerun.
AS_OF = "2026-02-26 00:00:00"
LOOKBACK = "3 days"


def utc_instant(text: str) -> Column:
    return F.lit(f"{text}+00:00").cast("timestamp")


def recent_slice_of(launches: DataFrame, as_of: str = AS_OF, lookback: str = LOOKBACK) -> DataFrame:
    """Launches with as_of - lookback <= time < as_of (NULL times excluded).

    Both bounds are literals, so the range reaches the Parquet scan. A table
    partitioned by event date is read from the matching dates only.
    """
    end = utc_instant(as_of)
    start = end - F.expr(f"INTERVAL {lookback}")
    return between(launches, start, end)


def recent_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return recent_slice_of(read_launches(spark, data_dir)).select(*LAUNCH_COLUMN_NAMES)


def recent_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sig.run_signatures(recent_slice_of(read_launches(spark, data_dir)))


def _launch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_launches(spark, data_dir).schema
    return jobs.read_stream(spark, table_path(data_dir, "process_launches"), schema)


def stream_command_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burst findings emitted by the streaming rule once their windows close."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-bursts")
    query = jobs.start_to_parquet(jobs.burst_findings_stream(_launch_stream(spark, data_dir)),
                                  f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the row rules upserted from a stream of launches."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-signals")
    table = unique_name("signals")
    sink.register_table(spark, table, table_path(data_dir, "signal_store"))
    query = jobs.start_signal_upserts(spark, _launch_stream(spark, data_dir), table,
                                      f"{root}/versions", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.table(table).select(*SIGNAL_COLUMNS)


def stream_ingest_sysmon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector lines ingested as a stream into a launch table partitioned by event date."""
    ensure_utc(spark)
    root, table = scratch_path(spark, "stream-ingest"), unique_name("launches")
    sink.create_launch_table(spark, table, f"{root}/launches", by_load=True)
    schema = read_table(spark, data_dir, "sysmon_lines").schema
    lines = jobs.read_stream(spark, table_path(data_dir, "sysmon_lines"), schema)
    jobs.start_ingest(lines, table, f"{root}/checkpoint").awaitTermination()
    return sink.read_launch_table(spark, table)
