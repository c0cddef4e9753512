"""From findings to signals, and from signals to risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.ids import alert_id, signal_id
from emberline.functions.references import resolve_references
from emberline.schemas import ALERT_COLUMNS, SIGNAL_COLUMNS

ALERT_THRESHOLD = 150


def build_signals(findings: DataFrame) -> DataFrame:
    """One signal per distinct signal id, with typed references.

    Findings sharing an id are identical (same second, object, rule and
    evidence key), so one row per id is kept.
    """
    return (findings
            .select(signal_id(F.col("time"), F.col("object"), F.col("detection_name"),
                              F.col("evidence_key")).alias("signal_id"),
                    "time", "object", "detection_name", "description", "risk_score",
                    "json_detail", resolve_references(F.col("mitre")).alias("references"),
                    "evidence_key")
            .dropDuplicates(["signal_id"])
            .select(*SIGNAL_COLUMNS))


def reference_table(findings: DataFrame) -> DataFrame:
    """Distinct (rule, id text) pairs with their resolved references."""
    return (findings.select("detection_name", "mitre").distinct()
            .withColumn("references", resolve_references(F.col("mitre"))))


def risk_alerts(signals: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per object: times, total risk and sorted sets, kept above ``threshold``.

    ``signals`` must hold one row per signal id. The grouping aggregates
    partially on each task before the shuffle; the collected sets are the
    content of the alert row itself.
    """
    grouped = (signals.groupBy("object")
               .agg(F.min("time").alias("earliest"), F.max("time").alias("latest"),
                    F.sum("risk_score").cast("long").alias("total_risk"),
                    F.array_sort(F.collect_set("signal_id")).alias("signal_ids"),
                    F.array_sort(F.array_distinct(F.flatten(
                        F.collect_set(F.col("references.id"))))).alias("reference_ids"),
                    F.array_sort(F.collect_set("detection_name")).alias("detection_names")))
    return (grouped.where(F.col("total_risk") > threshold)
            .withColumn("alert_id", alert_id(F.col("earliest"), F.col("object")))
            .select(*ALERT_COLUMNS))


def alert_signals(signals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Signals of alerted objects with that object's alert totals."""
    totals = alerts.select("object", "alert_id", "earliest", "latest", "total_risk")
    return signals.join(totals, "object", "inner").select(
        *SIGNAL_COLUMNS, "alert_id", "earliest", "latest", "total_risk")


def hosts_needing_attention(findings: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Hosts whose row-signature risk sums above ``threshold``, and why."""
    per_signal = (findings
                  .select(signal_id(F.col("time"), F.col("object"), F.col("detection_name"),
                                    F.col("evidence_key")).alias("signal_id"),
                          "time", "object", "detection_name", "risk_score")
                  .dropDuplicates(["signal_id"]))
    grouped = (per_signal.groupBy(F.col("object").alias("host"))
               .agg(F.min("time").alias("earliest"), F.max("time").alias("latest"),
                    F.sum("risk_score").cast("long").alias("total_risk"),
                    F.array_sort(F.collect_set("detection_name")).alias("detection_names")))
    return (grouped.where(F.col("total_risk") > threshold)
            .withColumn("alert_id", alert_id(F.col("earliest"), F.col("host")))
            .select("host", "earliest", "latest", "total_risk", "detection_names", "alert_id"))


# The bucket of signals without a time: after every real bucket.
UNTIMED_BUCKET = 2 ** 62


def alert_timeline(alerted_signals: DataFrame, threshold: int = ALERT_THRESHOLD,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Each alerted object's signals in time order with the running risk total.

    Signals are ordered by time (NULL times last), then signal id.
    ``crossed_threshold`` marks the one signal whose running total first
    exceeds ``threshold``. The running total is computed in two levels, so
    no task holds all signals of a busy object: risk is summed per object and
    time bucket of ``bucket_seconds``, a prefix over the buckets gives each
    bucket's starting total (one row per bucket), and the running sum inside
    each (object, bucket) group adds to it.
    """
    bucket = F.floor(F.unix_seconds("time") / F.lit(bucket_seconds)).cast("long")
    keyed = alerted_signals.select(
        "object", "signal_id", "time", "detection_name",
        F.col("risk_score").cast("long").alias("risk_score"),
        F.coalesce(bucket, F.lit(UNTIMED_BUCKET).cast("long")).alias("bucket"))
    group = ["object", "bucket"]
    per_bucket = keyed.groupBy(*group).agg(F.sum("risk_score").alias("bucket_risk"))
    before = Window.partitionBy("object").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = per_bucket.select(
        *group, F.coalesce(F.sum("bucket_risk").over(before), F.lit(0)).alias("start_risk"))
    within = Window.partitionBy(*group).orderBy("time", "signal_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (keyed.join(starts, group)
               .withColumn("running_risk", F.col("start_risk") + F.sum("risk_score").over(within)))
    crossed = ((F.col("running_risk") > threshold)
               & (F.col("running_risk") - F.col("risk_score") <= threshold))
    return running.select("object", "signal_id", "time", "detection_name", "risk_score",
                          "running_risk", crossed.alias("crossed_threshold"))
