"""An inventory of what was seen where: images and users per host, hashes per image.

It keeps one row per pair however often the pair occurs, and inventories of
two sets of launches merge into that of both. So a new batch is compared with
the stored inventory instead of the whole history, and batches may arrive in
any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.first_seen import NEW_HASH, NEW_PROCESS, NEW_USER

# Kinds of pairs, by the rule that flags the first of each.
KINDS = {"process": NEW_PROCESS, "user": NEW_USER, "hash": NEW_HASH}
PAIR = ["kind", "key", "value"]
INVENTORY_COLUMNS = [*PAIR, "first_seen", "last_seen", "first_guid", "launches"]


def inventory(launches: DataFrame) -> DataFrame:
    """First and last time of every pair, the process at the first, and the number of launches.

    Launches without a time, and pairs with a NULL part, are left out.
    """
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(rule.key).alias("key"), F.col(rule.value).alias("value"))
                      for kind, rule in KINDS.items()])
    seen = launches.where("time is not null").select(
        F.explode(pairs).alias("pair"), F.col("time").alias("first_seen"), F.col("time").alias("last_seen"),
        F.col("process_guid").alias("first_guid"), F.lit(1).cast("long").alias("launches"))
    return merged(seen.select("pair.*", *INVENTORY_COLUMNS[3:]).where("key is not null and value is not null"))


def merged(rows: DataFrame, *more) -> DataFrame:
    """One row per pair from several, with further aggregates if given."""
    first = F.min(F.struct("first_seen", F.col("first_guid").isNull().alias("unnamed"), "first_guid"))
    return rows.groupBy(*PAIR).agg(
        first.alias("first"), F.max("last_seen").alias("last_seen"), F.sum("launches").alias("launches"), *more).select(
        *PAIR, "first.first_seen", "last_seen", "first.first_guid", "launches",
        *[column for column in ("is_new",) if more])


def add_batch(stored: DataFrame, launches: DataFrame) -> DataFrame:
    """The stored inventory with a batch of launches; ``is_new`` marks pairs that it didn't hold."""
    both = stored.select(*INVENTORY_COLUMNS, F.lit(False).alias("new")).unionByName(
        inventory(launches).withColumn("new", F.lit(True)))
    return merged(both, F.bool_and("new").alias("is_new"))
