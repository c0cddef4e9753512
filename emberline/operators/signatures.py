"""Row signatures: rules that judge one launch at a time.

All row rules are evaluated in a single projection over one scan. Each launch
gets the array of rules it matches; rows matching none are filtered out
before any evidence is serialized, and the array is exploded into findings.
A row matching two rules gives two findings; repeated rows give repeated
findings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.evidence import row_evidence
from emberline.schemas import FINDING_COLUMNS


@dataclass(frozen=True)
class RowRule:
    """A signature over single launch rows.

    ``predicate`` builds the match condition; a NULL result never fires.
    ``mitre`` holds semicolon-separated technique and analytic ids.
    """

    name: str
    description: str
    risk: int
    mitre: str
    predicate: Callable[[], Column]
    object_col: str = "host"


def _registry_from_shell() -> Column:
    return (F.col("process_image").endswith("reg.exe")
            & F.col("process_parent_image").endswith("cmd.exe"))


def _log_clearing() -> Column:
    # 'cl' followed anywhere later (across line breaks too) by a log name.
    return (F.col("process_image").contains("wevtutil")
            & F.col("process_cmd").rlike("(?s)cl.*(System|Security|Setup|Application)"))


def _encoded_powershell() -> Column:
    return (F.col("process_image").endswith("powershell.exe")
            & F.lower(F.col("process_cmd")).contains("-enc"))


REGISTRY_FROM_SHELL = RowRule(
    name="Reg.exe called from Command Shell",
    description="Signature rule: the registry tool was started from a command shell.",
    risk=10,
    mitre="CAR-2013-03-001;T1012;T1112;T1547;T1574",
    predicate=_registry_from_shell,
)

LOG_CLEARING = RowRule(
    name="wevtutil clearing event log",
    description="Signature rule: the event-log utility cleared a system log.",
    risk=80,
    mitre="T1551",
    predicate=_log_clearing,
)

ENCODED_POWERSHELL = RowRule(
    name="Encoded Powershell",
    description="Signature rule: PowerShell started with an encoded command.",
    risk=60,
    mitre="T1086",
    predicate=_encoded_powershell,
)

ROW_SIGNATURES: tuple[RowRule, ...] = (REGISTRY_FROM_SHELL, LOG_CLEARING, ENCODED_POWERSHELL)


def any_rule_matches(rules: Sequence[RowRule]) -> Column:
    """True where at least one rule fires (NULL counts as no match)."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(r.predicate(), F.lit(False)) for r in rules])


def run_signatures(launches: DataFrame, rules: Sequence[RowRule] = ROW_SIGNATURES) -> DataFrame:
    """Findings of every row rule over ``launches`` in one pass.

    Output: the finding columns (time, object, risk_score, detection_name,
    description, json_detail, mitre, evidence_key). The evidence key is the
    launch's process guid and the evidence is the launch row as JSON.
    """
    hits = F.array_compact(F.array(*[
        F.when(r.predicate(), F.struct(
            F.lit(r.name).alias("detection_name"),
            F.lit(r.description).alias("description"),
            F.lit(r.risk).cast("int").alias("risk_score"),
            F.lit(r.mitre).alias("mitre"),
            F.col(r.object_col).alias("object")))
        for r in rules]))
    matched = (launches
               .where(any_rule_matches(rules))
               .select(F.col("time"), F.col("process_guid").alias("evidence_key"),
                       row_evidence(launches.schema).alias("json_detail"),
                       hits.alias("hits")))
    return (matched
            .select("time", "evidence_key", "json_detail", F.explode("hits").alias("hit"))
            .select(F.col("time"), F.col("hit.object").alias("object"),
                    F.col("hit.risk_score").alias("risk_score"),
                    F.col("hit.detection_name").alias("detection_name"),
                    F.col("hit.description").alias("description"),
                    F.col("json_detail"), F.col("hit.mitre").alias("mitre"),
                    F.col("evidence_key"))
            .select(*FINDING_COLUMNS))


def detect_registry_from_shell(launches: DataFrame) -> DataFrame:
    """Registry tool launched by the command shell."""
    return run_signatures(launches, [REGISTRY_FROM_SHELL])


def detect_log_clearing(launches: DataFrame) -> DataFrame:
    """Event-log utility clearing a System, Security, Setup or Application log."""
    return run_signatures(launches, [LOG_CLEARING])


def detect_encoded_powershell(launches: DataFrame) -> DataFrame:
    """PowerShell given an encoded command (``-enc`` in any case)."""
    return run_signatures(launches, [ENCODED_POWERSHELL])
