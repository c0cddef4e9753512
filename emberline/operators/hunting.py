"""Threat hunting over the launch table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.joins import broadcast_if_small
from emberline.schemas import HUNT_COLUMNS

# Characters in the blocks by which indicators are looked up; each indicator takes the largest that it can.
BLOCK_SIZES = (6, 3, 2, 1)


def powershell_launcher_predicate() -> Column:
    """Hidden-window or non-interactive PowerShell launchers (case-sensitive)."""
    cmd = F.col("process_cmd")
    hidden = (cmd.contains("-NoP") & cmd.contains("-NonI") & cmd.contains("-enc")
              & cmd.rlike(r"-W\s*Hidden"))
    quiet = cmd.contains("-s") & cmd.contains("-NoLogo") & cmd.contains("-NoProfile")
    return F.col("process_image").endswith("powershell.exe") & (hidden | quiet)


def hunt_powershell_launchers(launches: DataFrame) -> DataFrame:
    """Launches whose command looks like a post-exploitation PowerShell stager."""
    return launches.where(powershell_launcher_predicate()).select(*HUNT_COLUMNS)


def day_range(day: dt.date) -> tuple[Column, Column]:
    start = F.lit(f"{day.isoformat()} 00:00:00+00:00").cast("timestamp")
    end = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00+00:00").cast("timestamp")
    return start, end


def between(launches: DataFrame, start: Column, end: Column) -> DataFrame:
    """Launches with start <= time < end; prunes partitions where the table has an event date."""
    found = launches.where((F.col("time") >= start) & (F.col("time") < end))
    if "event_date" in launches.columns:
        found = found.where(F.col("event_date").between(F.to_date(start), F.to_date(end)))
    return found


def host_activity(launches: DataFrame, host: str, day: dt.date) -> DataFrame:
    """All launches on one host during one UTC day.

    The day is a range on ``time``, which reaches the Parquet scan as a
    pushed filter. A table partitioned by event date is read from that date only.
    """
    return between(launches, *day_range(day)).where(F.col("host") == host).select(*HUNT_COLUMNS)


def most_frequent(launches: DataFrame, column: str, k: int) -> DataFrame:
    """The k commonest non-NULL values of ``column`` with their launch counts.

    Ranked by count descending, ties by value ascending. The count is a
    partial aggregation; the top k is taken per task and merged, so only k
    rows reach the final ranking.
    """
    counts = (launches.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("launches")))
    order = [F.col("launches").desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rare_activity(launches: DataFrame, host: str | None = None, day: dt.date | None = None,
                  top_commands: int = 500, top_images: int = 20,
                  oldest_first: bool = False) -> DataFrame:
    """Launches whose command and image are both outside the most common ones.

    The top lists are ranked over the whole table; NULLs are never ranked,
    and candidates with a NULL command or image are left out. Both lists are
    bounded by their k, so they are broadcast to the anti-joins.
    """
    common_cmds = F.broadcast(most_frequent(launches, "process_cmd", top_commands)
                              .select("process_cmd"))
    common_images = F.broadcast(most_frequent(launches, "process_image", top_images)
                                .select("process_image"))
    candidates = launches.where(F.col("process_cmd").isNotNull()
                                & F.col("process_image").isNotNull())
    if host is not None:
        candidates = candidates.where(F.col("host") == host)
    if day is not None:
        start, end = day_range(day)
        candidates = candidates.where((F.col("time") >= start) & (F.col("time") < end))
    rare = (candidates
            .join(common_cmds, "process_cmd", "left_anti")
            .join(common_images, "process_image", "left_anti")
            .select(*HUNT_COLUMNS))
    return rare.orderBy("time", "process_guid") if oldest_first else rare


def trimmed(column: str) -> Column:
    """Text without the white space around it."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def clean_indicators(watchlist: DataFrame) -> DataFrame:
    """Distinct indicators with surrounding white space trimmed, empty ones dropped."""
    return watchlist.select(trimmed("indicator").alias("indicator")).where("indicator != ''").distinct()


def commands_with_indicators(launches: DataFrame, indicators: DataFrame) -> DataFrame:
    """Each distinct command with every indicator that it contains literally.

    Commands are cut into blocks of a few characters, one after another. Where
    an indicator of at least twice that length (less one) occurs, it covers a
    whole block, which then equals a piece of it. So blocks and pieces are joined
    on equality and ``contains`` confirms the few pairs left: one join, however
    long the watch list is. Short indicators take smaller blocks of their own.
    """
    size = F.coalesce(*[F.when(F.length("indicator") >= 2 * n - 1, n) for n in BLOCK_SIZES])
    pieces = indicators.withColumn("size", size).withColumn("start", F.explode(F.sequence(F.lit(1), "size"))).select(
        "indicator", F.substring("indicator", F.col("start"), F.col("size")).alias("block"))
    sizes = sorted(r[0] for r in indicators.select(size).distinct().collect())  # at most one of each BLOCK_SIZES
    blocks = F.array_distinct(F.concat(F.array().cast("array<string>"), *[
        F.regexp_extract_all("process_cmd", F.lit(f"(?s)(.{{{n}}})"), F.lit(1)) for n in sizes]))
    commands = launches.where("process_cmd is not null").select("process_cmd").distinct()
    return (commands.select("process_cmd", F.explode(blocks).alias("block"))
            .join(broadcast_if_small(pieces), "block")
            .where(F.col("process_cmd").contains(F.col("indicator"))).select("process_cmd", "indicator").distinct())


def search_indicators(launches: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairs of a launch and an indicator found literally in its command.

    Case matters, and '_' and '%' are plain characters.
    """
    found = commands_with_indicators(launches, clean_indicators(watchlist))
    return launches.join(found, "process_cmd").select("indicator", "time", "host", "process_guid", "process_cmd")


def watchlist_sweep(launches: DataFrame, watchlist: DataFrame, alerts: DataFrame) -> DataFrame:
    """Where each indicator was met: per host the first and last time, processes and users.

    File hashes (kind 'md5') are compared with the image's, in any case, and
    shown in upper case; all others are searched in commands. ``alerted``
    tells whether the host already has an alert, so that the others stand out.
    """
    listed = watchlist.select(trimmed("indicator").alias("indicator"), "kind").where("indicator != ''")
    hashes = listed.where("kind = 'md5'").select(F.upper("indicator").alias("indicator"), "kind").distinct()
    texts = listed.where("kind is null or kind != 'md5'").distinct()
    shown = ["indicator", "kind", "host", "time", "process_guid", "process_user"]
    by_hash = launches.join(broadcast_if_small(hashes), F.upper("process_md5") == F.col("indicator")).select(shown)
    in_command = commands_with_indicators(launches, texts.select("indicator").distinct())
    kinds = in_command.join(texts, "indicator")
    by_text = launches.join(kinds, "process_cmd").select(shown)
    hits = by_hash.unionByName(by_text).groupBy("indicator", "kind", "host").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count_distinct("process_guid").alias("processes"),
        F.array_sort(F.collect_set("process_user")).alias("users"))
    alerted = alerts.select(F.col("object").alias("host"), F.lit(True).alias("alerted")).distinct()
    return hits.join(alerted, "host", "left").select(
        "indicator", "kind", "host", "first_seen", "last_seen", "processes", "users",
        F.coalesce("alerted", F.lit(False)).alias("alerted"))


def host_users(launches: DataFrame, seed_rows: DataFrame) -> DataFrame:
    """Launch counts per user on the host of each seed process.

    ``seed_rows`` has ``seed_guid`` and ``host``. Counts per (host, user) are
    aggregated once, only for hosts that carry a seed, and then attached to
    every seed on that host, so a host shared by many seeds is scanned once.
    """
    seed_hosts = seed_rows.select("host").distinct()
    counts = (launches.join(seed_hosts, "host", "left_semi")
              .groupBy("host", "process_user").agg(F.count(F.lit(1)).alias("launches")))
    return (seed_rows.select("seed_guid", "host").join(counts, "host")
            .select("seed_guid", "host", "process_user", "launches"))
