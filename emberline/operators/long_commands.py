"""Unusually long command lines, judged against each host's own baseline.

Launches are first reduced to distinct command groups (host, user, image,
command), so a command that ran a million times weighs once. The per-host
baseline is a tiny aggregate (one row per host) joined back to the groups;
Spark's adaptive execution broadcasts it when its measured size is small
and splits the hot host's partition otherwise. No window over a host is
used, so no host's groups have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.evidence import to_evidence_json
from emberline.functions.ids import md5_of_parts
from emberline.schemas import FINDING_COLUMNS

# Browsers start with very long, harmless command lines.
EXCLUDED_IMAGE_SUFFIXES: tuple[str, ...] = ("chrome.exe", "firefox.exe")

LONG_COMMAND_NAME = "Unusually Long Command Line"
LONG_COMMAND_DESCRIPTION = ("Time Series Spikes rule: a command line far longer than "
                            "usual on its host.")
LONG_COMMAND_RISK = 40

PROFILE_KEYS = ["host", "process_user", "process_image", "process_cmd"]


def not_excluded(exclude: Sequence[str] = EXCLUDED_IMAGE_SUFFIXES):
    image = F.col("process_image")
    return image.isNotNull() & ~reduce(lambda a, b: a | b, [image.endswith(s) for s in exclude])


def command_profile(launches: DataFrame,
                    exclude: Sequence[str] = EXCLUDED_IMAGE_SUFFIXES) -> DataFrame:
    """Count, first and last time and length of each distinct command group."""
    return (launches
            .where(F.col("process_cmd").isNotNull() & not_excluded(exclude))
            .groupBy(*PROFILE_KEYS)
            .agg(F.count(F.lit(1)).alias("count"), F.min("time").alias("firstTime"),
                 F.max("time").alias("lastTime"))
            .withColumn("process_cmd_length", F.length("process_cmd")))


def host_length_baseline(profile: DataFrame) -> DataFrame:
    """Mean and sample deviation of command length per host, one vote per group."""
    return (profile.groupBy("host")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.avg("process_cmd_length").alias("avg"),
                 F.stddev_samp("process_cmd_length").alias("stdev")))


def long_command_outliers(launches: DataFrame, sigmas: float = 6.0,
                          exclude: Sequence[str] = EXCLUDED_IMAGE_SUFFIXES) -> DataFrame:
    """Command groups longer than the host mean plus ``sigmas`` deviations."""
    profile = command_profile(launches, exclude)
    baseline = host_length_baseline(profile).select("host", "avg", "stdev")
    return (profile.join(baseline, "host")
            .where(F.col("process_cmd_length") > F.col("avg") + F.lit(sigmas) * F.col("stdev")))


def detect_long_commands(launches: DataFrame, sigmas: float = 6.0,
                         exclude: Sequence[str] = EXCLUDED_IMAGE_SUFFIXES) -> DataFrame:
    """Findings for command groups far longer than their host's baseline."""
    outliers = long_command_outliers(launches, sigmas, exclude)
    evidence = to_evidence_json(F.struct(
        *[F.col(c) for c in PROFILE_KEYS], F.col("count"), F.col("firstTime"),
        F.col("lastTime"), F.col("process_cmd_length"), F.col("avg"), F.col("stdev")))
    return (outliers
            .select(F.col("lastTime").alias("time"), F.col("host").alias("object"),
                    F.lit(LONG_COMMAND_RISK).cast("int").alias("risk_score"),
                    F.lit(LONG_COMMAND_NAME).alias("detection_name"),
                    F.lit(LONG_COMMAND_DESCRIPTION).alias("description"),
                    evidence.alias("json_detail"), F.lit("").alias("mitre"),
                    md5_of_parts(*[F.col(c) for c in PROFILE_KEYS]).alias("evidence_key"))
            .select(*FINDING_COLUMNS))
