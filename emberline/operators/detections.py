"""All detection rules together, and per-rule run bookkeeping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators import bursts, first_seen, long_commands, signatures

REVIEW_PERIOD_START = "2026-02-15 00:00:00"


def run_detections(launches: DataFrame, period_start: str = REVIEW_PERIOD_START) -> DataFrame:
    """Findings of all eight rules, duplicates kept.

    The three row signatures share one scan, the three first-seen rules share
    one aggregation; the burst and long-command rules each aggregate once.
    """
    parts = [
        signatures.run_signatures(launches),
        bursts.detect_command_bursts(launches),
        first_seen.first_seen(launches, first_seen.FIRST_SEEN_RULES, period_start),
        long_commands.detect_long_commands(launches),
    ]
    return reduce(DataFrame.unionByName, parts)


# Analytic type recorded for each rule in the run records.
ANALYTIC_TYPES = {
    signatures.REGISTRY_FROM_SHELL.name: "Signature",
    signatures.LOG_CLEARING.name: "Signature",
    signatures.ENCODED_POWERSHELL.name: "Signature",
    bursts.BURST_NAME: "Signature",
    first_seen.NEW_PROCESS.name: "First Time Seen",
    first_seen.NEW_USER.name: "First Time Seen",
    first_seen.NEW_HASH.name: "First Time Seen",
    long_commands.LONG_COMMAND_NAME: "Time Series Spikes",
}


def detection_run_metrics(launches: DataFrame, findings: DataFrame | None = None,
                          mode: str = "production",
                          period_start: str = REVIEW_PERIOD_START) -> DataFrame:
    """One run record per rule: rows in, findings out, mode and analytic type.

    Rows in are counted in one pass over the launches (all rows for row and
    first-seen rules, rows passing the browser exclusion for the long-command
    rule) plus the number of burst groups for the burst rule; findings are
    counted per rule in one aggregation.
    """
    if findings is None:
        findings = run_detections(launches, period_start)
    long_name = long_commands.LONG_COMMAND_NAME
    row_rules = [n for n in ANALYTIC_TYPES if n not in (bursts.BURST_NAME, long_name)]
    totals = launches.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(long_commands.not_excluded()).alias("long_rows"))
    per_rule = totals.select(F.explode(F.array(
        *[F.struct(F.lit(n).alias("detection_name"), F.col("all_rows").alias("incoming"))
          for n in row_rules],
        F.struct(F.lit(long_name).alias("detection_name"),
                 F.col("long_rows").alias("incoming")))).alias("r")).select("r.*")
    burst_rows = (bursts.command_burst_groups(launches)
                  .agg(F.count(F.lit(1)).alias("incoming"))
                  .select(F.lit(bursts.BURST_NAME).alias("detection_name"), "incoming"))
    counts = findings.groupBy("detection_name").agg(F.count(F.lit(1)).alias("alerts"))
    kinds = F.create_map(*[F.lit(x) for kv in ANALYTIC_TYPES.items() for x in kv])
    return (per_rule.unionByName(burst_rows)
            .join(counts, "detection_name", "left")
            .select("detection_name", kinds[F.col("detection_name")].alias("analytic_type"),
                    F.lit(mode).alias("mode"),
                    F.col("incoming").cast("long").alias("incoming_events"),
                    F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts")))


def rule_overlap(findings: DataFrame, rule_names: list[str]) -> DataFrame:
    """Per pair of the given rules (rule_a < rule_b), the launches both flag.

    ``findings`` carry the launch's process guid as ``evidence_key``. Each
    launch's distinct rule names are gathered (at most ``len(rule_names)``)
    and paired inside that small list, so the pairs per launch are bounded by
    the number of rules, never by the data; the pair counts aggregate
    partially before the shuffle.
    """
    per_launch = (findings.where(F.col("detection_name").isin(rule_names)
                                 & F.col("evidence_key").isNotNull())
                  .groupBy("evidence_key")
                  .agg(F.array_sort(F.collect_set("detection_name")).alias("rules"))
                  .where(F.size("rules") >= 2))
    rules = F.col("rules")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(rules) - 1),
        lambda i: F.transform(F.slice(rules, i + 1, F.size(rules)),
                              lambda r: F.struct(F.element_at(rules, i).alias("rule_a"),
                                                 r.alias("rule_b")))))
    return (per_launch.select(F.explode(pairs).alias("p"))
            .groupBy("p.rule_a", "p.rule_b").agg(F.count(F.lit(1)).alias("shared_launches")))
