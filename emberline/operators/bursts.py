"""Bursts of reconnaissance and execution tools per host.

Watched launches are counted per host and five-minute tumbling window. The
group key includes the window, so a host that launches tools all day is
spread over many groups, and the partial aggregation before the shuffle keeps
one row per host and window per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.evidence import to_evidence_json
from emberline.functions.ids import utc_text
from emberline.schemas import FINDING_COLUMNS

# Tool names watched by the burst rule; '.exe' is appended and tested as a
# case-sensitive suffix of the image path.
WATCHED_TOOLS: tuple[str, ...] = (
    "arp", "at", "attrib", "cscript", "dsquery", "hostname", "ipconfig", "mimikatz",
    "nbstat", "net", "netsh", "nslookup", "ping", "quser", "qwinsta", "reg", "runas",
    "sc", "schtasks", "ssh", "systeminfo", "taskkill", "telnet", "tracert", "wscript",
    "xcopy",
)

BURST_NAME = "Quick execution of a series of suspicious commands"
BURST_DESCRIPTION = ("Signature rule: a host launched a quick series of discovery "
                     "and execution tools.")
BURST_RISK = 40
# The analytic and technique ids the burst rule is tagged with.
BURST_MITRE = ("CAR-2013-04-002;T1003;T1069;T1057;T1021;T1543;T1112;T1574;T1018;T1569;"
               "T1053;T1029;T1033;T1007;T1082;T1049;T1016;T1010;T1518;T1046;T1562;"
               "T1098;T1059;T1012")


def is_watched(tools: Sequence[str] = WATCHED_TOOLS) -> Column:
    image = F.col("process_image")
    return reduce(lambda a, b: a | b, [image.endswith(f"{t}.exe") for t in tools])


def command_burst_groups(launches: DataFrame, tools: Sequence[str] = WATCHED_TOOLS,
                         window: str = "5 minutes") -> DataFrame:
    """Watched launches per host and tumbling window.

    Windows are epoch-aligned [start, start + length). Sets of images and of
    non-NULL commands are sorted by code point.
    """
    grouped = (launches
               .where(F.col("time").isNotNull() & is_watched(tools))
               .groupBy("host", F.window("time", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("count"),
                    F.array_sort(F.collect_set("process_image")).alias("unique_processes"),
                    F.array_sort(F.collect_set("process_cmd")).alias("unique_cmd_lines")))
    return grouped.select(F.col("w.start").alias("time"), F.col("w.end").alias("window_end"),
                          "host", "count", "unique_processes", "unique_cmd_lines")


def bursts_to_findings(groups: DataFrame, threshold: int = 5) -> DataFrame:
    """Findings for groups with more than ``threshold`` watched launches."""
    evidence = to_evidence_json(F.struct(
        F.col("time"), F.col("host"), F.col("count"),
        F.struct(F.col("time").alias("start"), F.col("window_end").alias("end")).alias("window"),
        F.col("unique_processes"), F.col("unique_cmd_lines")))
    return (groups
            .where(F.col("count") > threshold)
            .select(F.col("time"), F.col("host").alias("object"),
                    F.lit(BURST_RISK).cast("int").alias("risk_score"),
                    F.lit(BURST_NAME).alias("detection_name"),
                    F.lit(BURST_DESCRIPTION).alias("description"),
                    evidence.alias("json_detail"), F.lit(BURST_MITRE).alias("mitre"),
                    F.concat(F.col("host"), F.lit("|"), utc_text(F.col("time")))
                    .alias("evidence_key"))
            .select(*FINDING_COLUMNS))


def detect_command_bursts(launches: DataFrame, tools: Sequence[str] = WATCHED_TOOLS,
                          window: str = "5 minutes", threshold: int = 5) -> DataFrame:
    """Hosts launching more than ``threshold`` watched tools in one window."""
    return bursts_to_findings(command_burst_groups(launches, tools, window), threshold)
