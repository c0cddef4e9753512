"""Hunting and investigation jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import hunting, lineage
from emberline.operators.first_seen import FIRST_SEEN_RULES
from emberline.operators.signatures import ROW_SIGNATURES
from emberline.plans import detection
from emberline.schemas import HUNT_COLUMNS
from emberline.session import stored, ensure_utc
from emberline.sources.tables import launches as read_launches
from emberline.sources.tables import read_table

# The host and day an analyst narrows a hunt to.
HUNT_HOST = "fs-hub-01.corp.test"
HUNT_DAY = dt.date(2026, 2, 10)
TOP_COMMANDS = 500
TOP_IMAGES = 20


def _launches(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_launches(spark, data_dir)


def hunt_powershell_launchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.hunt_powershell_launchers(_launches(spark, data_dir))


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.host_activity(_launches(spark, data_dir), HUNT_HOST, HUNT_DAY)


def most_frequent_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.most_frequent(_launches(spark, data_dir), "process_cmd", TOP_COMMANDS)


def most_frequent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.most_frequent(_launches(spark, data_dir), "process_image", TOP_IMAGES)


def rare_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.rare_activity(_launches(spark, data_dir), top_commands=TOP_COMMANDS,
                                 top_images=TOP_IMAGES)


def search_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return hunting.search_indicators(_launches(spark, data_dir),
                                     read_table(spark, data_dir, "ioc_watchlist"))


def watchlist_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts where watch-list indicators were met, and whether they already have an alert."""
    return hunting.watchlist_sweep(_launches(spark, data_dir), read_table(spark, data_dir, "ioc_watchlist"),
                                   detection.risk_alerts(spark, data_dir))


def launcher_rare_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare activity on every host and UTC day where a launcher was found."""
    launches = _launches(spark, data_dir)
    host_days = (hunting.hunt_powershell_launchers(launches)
                 .select("host", F.to_date("time").alias("day")).distinct())
    rare = hunting.rare_activity(launches, top_commands=TOP_COMMANDS, top_images=TOP_IMAGES)
    return (rare.withColumn("day", F.to_date("time"))
            .join(host_days, ["host", "day"], "inner")
            .select(*HUNT_COLUMNS, "day"))


def _investigation_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "investigations").select(
        F.col("target_guid").alias("seed_guid"))


def _index(spark: SparkSession, data_dir: str, *relations: str) -> DataFrame:
    """The process index of all investigated processes and their relatives, or those of some relations."""
    return lineage.family_index(_launches(spark, data_dir), _investigation_seeds(spark, data_dir),
                                relations or lineage.RELATIONS)


def lookup_process(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = _investigation_seeds(spark, data_dir)
    return lineage.lookup_process(lineage.seed_index(_launches(spark, data_dir), seeds), seeds)


def host_users(spark: SparkSession, data_dir: str) -> DataFrame:
    launches = _launches(spark, data_dir)
    seeds = _investigation_seeds(spark, data_dir)
    return hunting.host_users(launches, lineage.known_seeds(lineage.seed_index(launches, seeds), seeds))


def _family(spark: SparkSession, data_dir: str, *relations: str) -> lineage.Family:
    return lineage.Family(_index(spark, data_dir, *relations), _investigation_seeds(spark, data_dir))


def children(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "child").children()


def grandchildren(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "grandchild").grandchildren()


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "parent", "grandparent", "great_grandparent").ancestors()


def siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "sibling").siblings()


def cousins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "cousin").cousins()


def second_cousins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "second_cousin").second_cousins()


def process_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir).all()


def process_family_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    index = _index(spark, data_dir)
    family = lineage.process_family(index, _investigation_seeds(spark, data_dir))
    return lineage.process_family_edges(index, family)


def all_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.all_descendants(_launches(spark, data_dir),
                                   _investigation_seeds(spark, data_dir))


def hunt_to_process_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every launcher found by the hunt becomes a seed of one family job."""
    launches = _launches(spark, data_dir)
    seeds = stored(hunting.hunt_powershell_launchers(launches).select(
        F.col("process_guid").alias("seed_guid")).distinct())
    return lineage.process_family(lineage.family_index(launches, seeds), seeds)


# Rules whose evidence key is a launch's process guid.
PROCESS_RULE_NAMES = [r.name for r in ROW_SIGNATURES] + [r.name for r in FIRST_SEEN_RULES]


def alert_process_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process families of the launches behind every alert, in one job."""
    launches = _launches(spark, data_dir)
    alerted = detection.alert_signals(spark, data_dir)
    seeds = stored(alerted.where(F.col("detection_name").isin(PROCESS_RULE_NAMES))
                        .select(F.col("evidence_key").alias("seed_guid")).distinct())
    return lineage.process_family(lineage.family_index(launches, seeds), seeds)


def investigation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case with its target's host, its number of relatives per relation and the alerts on that host.

    An alert touches a host if it is about the host or one of its signals comes from there.
    """
    launches, seeds = _launches(spark, data_dir), _investigation_seeds(spark, data_dir)
    counts = lineage.relation_counts(lineage.family_index(launches, seeds), seeds)
    alerted = detection.alert_signals(spark, data_dir)
    hosts = F.array("object", F.get_json_object("json_detail", "$.host"))
    touching = (alerted.select(F.explode(hosts).alias("host"), "alert_id", "total_risk").where("host is not null")
                .groupBy("host").agg(F.array_sort(F.collect_set("alert_id")).alias("alert_ids"),
                                     F.max("total_risk").alias("highest_risk")))
    relations = ["children", "grandchildren", "parents", "grandparents", "great_grandparents", "siblings",
                 "cousins", "second_cousins"]
    cases = read_table(spark, data_dir, "investigations").select("case_id", "target_guid", "opened", "reason")
    return (cases.join(counts.withColumnRenamed("seed_guid", "target_guid"), "target_guid", "left")
            .join(touching, "host", "left").fillna(0, relations).select(
                "case_id", "target_guid", "opened", "reason", "host", *relations,
                F.coalesce("alert_ids", F.array().cast("array<string>")).alias("alert_ids"), "highest_risk"))
