"""Ingest jobs: collector lines into the launch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import sightings
from emberline.plans.storage import unique_name
from emberline.session import ensure_utc, scratch_path
from emberline.sinks import tables as sink
from emberline.sources import sysmon
from emberline.sources.tables import launches as read_launches
from emberline.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "sysmon_lines")


def new_launch_table(spark: SparkSession, prefix: str = "launches") -> str:
    """A fresh, empty launch table in this run's folder; returns its name."""
    name = unique_name(prefix)
    sink.create_launch_table(spark, name, scratch_path(spark, prefix))
    return name


def ingest_sysmon_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the collector batch and append it to a launch table."""
    table = new_launch_table(spark)
    sink.append_launches(sysmon.normalize_launches(_lines(spark, data_dir)), table)
    return sink.read_launch_table(spark, table)


def append_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The launch table after loading the stored history and appending the batch."""
    table = new_launch_table(spark)
    sink.append_launches(read_launches(spark, data_dir), table)
    sink.append_launches(sysmon.normalize_launches(_lines(spark, data_dir)), table)
    return sink.read_launch_table(spark, table)


def collector_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every line of the collector batch, per file, and set the unreadable ones aside.

    Outcomes are stored by kind first, so that each line is parsed once. The
    rejected lines make a quarantine table of this run.
    """
    path = scratch_path(spark, "batch-outcomes")
    outcomes = sysmon.batch_outcomes(_lines(spark, data_dir))
    outcomes.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(outcomes.schema).parquet(path)
    sink.save_table(stored.where("outcome = 'rejected'").select("source_file", "line_no", "line"),
                    unique_name("quarantine"), scratch_path(spark, "quarantine"))
    return sysmon.batch_audit(stored)


def update_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collector batch into the stored inventory of sightings, and mark what it brings first."""
    root, table = scratch_path(spark, "sightings"), unique_name("sightings")
    known = sightings.inventory(read_launches(spark, data_dir)).withColumn("is_new", F.lit(False))
    sink.save_table(known, table, f"{root}/history")
    updated = sightings.add_batch(spark.table(table), sysmon.normalize_launches(_lines(spark, data_dir)))
    sink.repoint_table(spark, table, sink.write_new_version(updated, root))
    return spark.table(table)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return sysmon.event_times(_lines(spark, data_dir))


def launches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sysmon.launches_per_year(read_launches(spark, data_dir))
