"""Detection jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables and
returns the result DataFrame lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import bursts, detections, first_seen, long_commands, signals
from emberline.operators import signatures as sig
from emberline.session import cut_lineage, ensure_utc
from emberline.sources.tables import launches as read_launches

REVIEW_PERIOD_START = detections.REVIEW_PERIOD_START


def _launches(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_launches(spark, data_dir)


def detect_registry_from_shell(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.detect_registry_from_shell(_launches(spark, data_dir))


def detect_log_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.detect_log_clearing(_launches(spark, data_dir))


def detect_encoded_powershell(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.detect_encoded_powershell(_launches(spark, data_dir))


def run_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.run_signatures(_launches(spark, data_dir))


def command_burst_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.command_burst_groups(_launches(spark, data_dir))


def detect_command_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.detect_command_bursts(_launches(spark, data_dir))


def detect_new_process(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen.detect_new_process(_launches(spark, data_dir), REVIEW_PERIOD_START)


def detect_new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen.detect_new_user(_launches(spark, data_dir), REVIEW_PERIOD_START)


def detect_new_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen.detect_new_hash(_launches(spark, data_dir), REVIEW_PERIOD_START)


def detect_new_process_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen.detect_new_process(_launches(spark, data_dir), REVIEW_PERIOD_START,
                                         history="period")


def first_seen_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen.first_seen(_launches(spark, data_dir), first_seen.FIRST_SEEN_RULES,
                                 REVIEW_PERIOD_START)


def command_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_commands.command_profile(_launches(spark, data_dir))


def host_length_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_commands.host_length_baseline(
        long_commands.command_profile(_launches(spark, data_dir)))


def detect_long_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_commands.detect_long_commands(_launches(spark, data_dir))


def run_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.run_detections(_launches(spark, data_dir), REVIEW_PERIOD_START)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of process-level rules and how many launches both flag."""
    names = ([r.name for r in sig.ROW_SIGNATURES]
             + [r.name for r in first_seen.FIRST_SEEN_RULES])
    return detections.rule_overlap(run_detections(spark, data_dir), names)


def build_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.build_signals(run_detections(spark, data_dir))


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.reference_table(run_detections(spark, data_dir))


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.risk_alerts(build_signals(spark, data_dir))


def alert_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of alerted objects; the rules run once, and their signals are stored."""
    built = cut_lineage(build_signals(spark, data_dir))
    return signals.alert_signals(built, signals.risk_alerts(built))


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of every alerted object in time order, with the running risk total."""
    return signals.alert_timeline(alert_signals(spark, data_dir))


def hosts_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts need attention and why: row signatures rolled up per host."""
    return signals.hosts_needing_attention(run_signatures(spark, data_dir))
