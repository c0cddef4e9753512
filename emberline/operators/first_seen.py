"""First-seen rules: the first sighting of a (key, value) pair.

The first sighting of a pair is its earliest launch by time, ties broken by
the smaller process guid. A finding is raised when that first sighting falls
in the review period.

Plan: one scan of the narrow key columns explodes each launch into one
(rule, key, value) triple per rule and takes the smallest (time, guid) per
triple (partial aggregation before the shuffle, so a hot host costs no more
than its distinct pairs). Only pairs first seen inside the period fire; their
whole rows are then fetched from the period slice alone (a filter on time that
reaches the Parquet scan) by an equi-join on guid and time. Evidence JSON is
built for those few rows only.

With ``history="period"`` rows before the period are removed first, so a
pair seen before and again inside the period fires.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.evidence import row_evidence
from emberline.schemas import FINDING_COLUMNS


@dataclass(frozen=True)
class FirstSeenRule:
    """Flag the first ``value`` seen for each ``key``; the key is the object."""

    name: str
    description: str
    key: str
    value: str
    risk: int = 5
    mitre: str = ""


NEW_PROCESS = FirstSeenRule(
    name="First Process Launch on Host",
    description="First Time Seen rule: an image ran on this host for the first time.",
    key="host", value="process_image")

NEW_USER = FirstSeenRule(
    name="First Active User on Host",
    description="First Time Seen rule: a user was active on this host for the first time.",
    key="host", value="process_user")

NEW_HASH = FirstSeenRule(
    name="New MD5 for process path",
    description="First Time Seen rule: an image path appeared with a new MD5.",
    key="process_image", value="process_md5")

FIRST_SEEN_RULES: tuple[FirstSeenRule, ...] = (NEW_PROCESS, NEW_USER, NEW_HASH)


def utc_instant(text: str) -> Column:
    """A literal UTC timestamp from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def _triples(df: DataFrame, rules: Sequence[FirstSeenRule], extra: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(i).alias("rule"), F.col(r.key).alias("k"), F.col(r.value).alias("v"))
        for i, r in enumerate(rules)])
    return (df.select(*extra, F.explode(pairs).alias("p"))
              .select(*extra, "p.rule", "p.k", "p.v")
              .where(F.col("k").isNotNull() & F.col("v").isNotNull()))


def first_sightings(launches: DataFrame, rules: Sequence[FirstSeenRule] = FIRST_SEEN_RULES) -> DataFrame:
    """When and by which process each rule's pairs were first seen: rule, k, v, first_time, first_guid."""
    return (_triples(launches, rules, ["time", "process_guid"]).groupBy("rule", "k", "v")
            .agg(F.min(F.struct("time", "process_guid")).alias("first"))
            .select("rule", "k", "v", F.col("first.time").alias("first_time"),
                    F.col("first.process_guid").alias("first_guid")))


def first_seen(launches: DataFrame, rules: Sequence[FirstSeenRule] = FIRST_SEEN_RULES,
               period_start: str = "2026-02-15 00:00:00", history: str = "all") -> DataFrame:
    """Findings of the given first-seen rules, in one pass over the history.

    ``period_start`` is UTC wall-clock text. ``history`` is ``"all"`` (judge
    against the whole table) or ``"period"`` (judge only inside the period).
    """
    if history not in ("all", "period"):
        raise ValueError("history must be 'all' or 'period'")
    start = utc_instant(period_start)
    timed = launches.where(F.col("time").isNotNull())
    if history == "period":
        timed = timed.where(F.col("time") >= start)
    firsts = first_sightings(timed, rules).where(F.col("first_time") >= start)

    def of_rule(columns: Sequence[str]) -> Column:
        return F.element_at(F.array(*[F.col(c) for c in columns]), F.col("rule") + 1)

    in_period = timed.where(F.col("time") >= start)
    # One process can have several rows at one time, so the pair is compared too.
    matched = in_period.join(firsts, in_period["process_guid"].eqNullSafe(firsts["first_guid"])
                             & (in_period["time"] == firsts["first_time"])).where(
        (F.col("k") == of_rule([r.key for r in rules])) & (F.col("v") == of_rule([r.value for r in rules])))
    evidence = row_evidence(launches.schema)
    chosen = (matched
              .groupBy("rule", "k", "v")
              .agg(F.min(F.struct(F.col("process_guid"), evidence.alias("json"),
                                  F.col("time"))).alias("first")))
    meta = F.element_at(F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(r.description).alias("description"),
                 F.lit(r.risk).cast("int").alias("risk"), F.lit(r.mitre).alias("mitre"))
        for r in rules]), F.col("rule") + 1)
    return (chosen
            .select(F.col("first.time").alias("time"), F.col("k").alias("object"),
                    meta["risk"].alias("risk_score"), meta["name"].alias("detection_name"),
                    meta["description"].alias("description"),
                    F.col("first.json").alias("json_detail"), meta["mitre"].alias("mitre"),
                    F.col("first.process_guid").alias("evidence_key"))
            .select(*FINDING_COLUMNS))


def detect_new_process(launches: DataFrame, period_start: str = "2026-02-15 00:00:00",
                       history: str = "all") -> DataFrame:
    """First launch of each image on each host, when it falls in the period."""
    return first_seen(launches, [NEW_PROCESS], period_start, history)


def detect_new_user(launches: DataFrame, period_start: str = "2026-02-15 00:00:00",
                    history: str = "all") -> DataFrame:
    """First activity of each user on each host, when it falls in the period."""
    return first_seen(launches, [NEW_USER], period_start, history)


def detect_new_hash(launches: DataFrame, period_start: str = "2026-02-15 00:00:00",
                    history: str = "all") -> DataFrame:
    """First appearance of each MD5 for each image path, when it falls in the period."""
    return first_seen(launches, [NEW_HASH], period_start, history)
