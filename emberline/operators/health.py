"""Detection health: run records of every rule execution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "experiment", "status", "start_time", "end_time", "analytic_type",
               "mode", "run_name", "alerts", "incoming_events", "duration_seconds"]


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Tags and metrics lifted into columns, plus the duration in whole seconds."""
    tag, metric = F.col("tags"), F.col("metrics")
    duration = F.when(F.col("end_time").isNotNull(),
                      F.unix_seconds("end_time") - F.unix_seconds("start_time"))
    return runs.select(
        "run_id", "experiment", "status", "start_time", "end_time",
        F.try_element_at(tag, F.lit("analytic_type")).alias("analytic_type"),
        F.try_element_at(tag, F.lit("mode")).alias("mode"),
        F.try_element_at(tag, F.lit("run.name")).alias("run_name"),
        F.try_element_at(metric, F.lit("alerts")).cast("double").alias("alerts"),
        F.try_element_at(metric, F.lit("incoming_events")).cast("double")
        .alias("incoming_events"),
        duration.cast("long").alias("duration_seconds"))


def run_precedence() -> list[Column]:
    """A finished run (non-NULL end) beats a running one; a later end beats an earlier."""
    return [F.col("end_time").isNotNull(), F.col("end_time")]


def health_table(flat_runs: DataFrame) -> DataFrame:
    """One row per run id, the most complete record winning."""
    ranked = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(run_precedence())],
                      *[F.col(c).alias(c) for c in RUN_COLUMNS if c != "run_id"])
    best = flat_runs.groupBy("run_id").agg(F.max(ranked).alias("_b"))
    return best.select("run_id", *[F.col(f"_b.{c}").alias(c)
                                   for c in RUN_COLUMNS if c != "run_id"])


# Run states recorded by the tracker.
RUN_STATUSES = ("FINISHED", "FAILED", "RUNNING", "KILLED")


def health_summary(health_rows: DataFrame) -> DataFrame:
    """Per rule (experiment and run name) and mode: how its runs went.

    Counts runs in each state, the mean and longest duration of ended runs,
    and the events read and alerts raised with their ratio (NULL when no
    events were read), so a rule that stopped finishing, slowed down or
    started to alert on everything stands out. ``health_rows`` holds one row
    per run, as :func:`health_table` gives.
    """
    status = F.col("status")
    totals = (health_rows.groupBy("experiment", "run_name", "mode")
              .agg(F.count(F.lit(1)).alias("runs"),
                   *[F.count_if(status == s).alias(s.lower()) for s in RUN_STATUSES],
                   F.avg("duration_seconds").alias("mean_duration_seconds"),
                   F.max("duration_seconds").alias("max_duration_seconds"),
                   F.sum("incoming_events").alias("incoming_events"),
                   F.sum("alerts").alias("alerts")))
    return totals.withColumn(
        "alerts_per_event",
        F.when(F.col("incoming_events") > 0, F.col("alerts") / F.col("incoming_events")))
