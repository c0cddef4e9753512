"""Groups of near-equal texts by the Jaccard similarity of their word n-grams.

Two sets that are similar enough must share one of the n-grams that come first
in a common order, so only those are indexed. Rare n-grams come first and are
indexed alone. Frequent ones, such as those of a passage that many texts
quote, are indexed in twos: a text that runs out of rare n-grams lists its
frequent ones in order, far enough that a similar text must share two
neighbours. Texts under the same index key first compare short sketches, which
rule out most pairs that differ too much, and the rest are compared in full.

Which n-grams are frequent only decides how many texts are compared, never
the result. That allows counting a fixed share of them and keeping the answer
in a bit table of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.components import connected_components
from emberline.llm.scans import TEXTS_AT_ONCE, hash_words, lists, mix, scan_texts
from emberline.session import scratch_path
from emberline.sources.tables import read_table

# N-grams are 55-bit numbers; the text's number in its block fits above them.
GRAM_BITS = np.uint64(55)
assert TEXTS_AT_ONCE <= 1 << 9
# N-grams below this number are counted; one in more than FREQUENT texts is frequent.
COUNTED = np.uint64(0.3 * 2**55)
FREQUENT = 12
# Largest bit table, in bits (32 MB).
MOST_BITS = 1 << 28
# Bits in the sketch of a set.
SKETCH_BITS = 512


class GramSets:
    """The n-gram sets of a block of texts: ``grams`` ascending within each text."""

    def __init__(self, texts: list[str | None], size: int):
        words, self.texts = hash_words(texts, fold_case=True), len(texts)
        count = np.bincount(words.owner, minlength=self.texts)
        first = np.cumsum(count) - count
        # A text of fewer words than an n-gram has one n-gram of all its words.
        place = np.arange(len(words.owner)) - first[words.owner]
        heads = np.flatnonzero(place <= np.maximum(count - size, 0)[words.owner])
        grams = np.zeros(len(heads), np.uint64)
        for step in range(size):
            at = np.minimum(heads + step, max(0, len(words.owner) - 1))
            inside = place[heads] + step < count[words.owner[heads]]
            grams = mix(grams + np.where(inside, words.hashes[at], np.uint64(step + 1)))
        keys = np.unique((words.owner[heads].astype(np.uint64) << GRAM_BITS) | (grams >> np.uint64(9)))
        self.owner = (keys >> GRAM_BITS).astype(np.int64)
        self.grams = keys & np.uint64((1 << 55) - 1)
        self.sizes = np.bincount(self.owner, minlength=self.texts)
        self.borders = np.concatenate([[0], np.cumsum(self.sizes)])

    def fingerprints(self) -> np.ndarray:
        """A 64-bit number per set, the same for equal sets; 0 for empty ones."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.grams + np.uint64(1)))])
        return (sums[self.borders[1:]] - sums[self.borders[:-1]]).view(np.int64)

    def sketches(self) -> pa.ListArray:
        """SKETCH_BITS bits per set, each telling whether an odd number of its n-grams fall on it.

        An n-gram that only one of two sets holds changes one bit, so the sets
        differ in at least as many n-grams as their sketches do in bits.
        """
        at = self.owner * SKETCH_BITS + (self.grams & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
        odd = np.bincount(at, minlength=self.texts * SKETCH_BITS) & 1
        numbers = np.packbits(odd.astype(np.uint8)).view(np.int64)
        return lists(numbers, np.arange(self.texts + 1) * (SKETCH_BITS // 64))


class BitTable(NamedTuple):
    """A set of 64-bit numbers that may answer yes for others too, of bounded size.

    Broadcast it as a plain tuple, which executors can read without this module.
    """

    bits: int
    words: np.ndarray

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        at = numbers.astype(np.uint64) & np.uint64(self.bits - 1)
        return (self.words[(at >> np.uint64(5)).astype(np.int64)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 > 0


def bit_table(numbers: DataFrame, column: str) -> BitTable:
    """Build a BitTable of a column's values, about eight bits for each up to MOST_BITS."""
    bits = min(MOST_BITS, max(1 << 10, 1 << (8 * numbers.count()).bit_length()))
    at = F.col(column).bitwiseAND(bits - 1)
    found = (numbers.groupBy(F.shiftright(at, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, int(({column} & {bits - 1}) & 31))")).alias("value")).toArrow())
    words = np.zeros(bits // 32, np.uint32)
    words[found["word"].to_numpy()] = found["value"].to_numpy().astype(np.uint32)
    return BitTable(bits, words)


def index_keys(sets: GramSets, shared: BitTable, frequent: BitTable, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of each set and the text they belong to.

    With at most ``spare`` n-grams missing in a similar set, ``spare + 1`` rare
    ones suffice. With fewer rare ones, each missing or added n-gram breaks at
    most two neighbours among the frequent ones, which tells how many to list.
    """
    spare = (100 - percent) * sets.sizes // 100
    counted = sets.grams < COUNTED
    rare = counted.copy()
    rare[counted] = ~frequent.holds(sets.grams[counted])

    def rank(chosen: np.ndarray) -> np.ndarray:
        """Place of each chosen n-gram among the chosen ones of its text."""
        before = np.concatenate([[0], np.cumsum(chosen)])
        return before[np.flatnonzero(chosen)] - before[sets.borders[sets.owner[chosen]]]

    alone = rare.copy()
    alone[rare] = rank(rare) <= spare[sets.owner[rare]]
    have = np.bincount(sets.owner[alone], minlength=sets.texts)
    need = np.where(have > spare, 0, 2 * (spare - have) + 3)
    listed = ~rare
    listed[~rare] = rank(~rare) < need[sets.owner[~rare]]
    grams, owner = sets.grams[listed], sets.owner[listed]
    twos = owner[1:] == owner[:-1]
    pairs = mix(grams[:-1][twos] * np.uint64(3) + mix(grams[1:][twos]))
    alone[alone] = shared.holds(sets.grams[alone])
    return (np.concatenate([sets.grams[alone], pairs]).view(np.int64),
            np.concatenate([sets.owner[alone], owner[1:][twos]]))


def may_be_similar(percent: int) -> Column:
    """Whether sets of sizes ``n``, ``m`` with sketches ``sketch_a``, ``sketch_b`` can reach ``percent``.

    Similar sets differ in at most (100 - percent) / (100 + percent) of n + m n-grams.
    """
    differ = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m) "
                  f"and {100 + percent} * ({differ}) <= {100 - percent} * (n + m)")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` of every document.

    A text's set holds its distinct runs of ``words`` words, with A-Z in lower
    case; a shorter text is one run. Texts link when their sets' intersection
    is at least ``percent`` (80 or more) of the union, and ``component_id`` is
    the smallest id reachable through links. Null texts and texts without
    words link with nothing. Repeated rows are copies of each other.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    digests, keys = index_texts(docs, words, percent, id_col, text_col)
    # Copies become one set, so that no step below meets a large group of them.
    distinct = (digests.filter("n_shingles > 0").groupBy("set_id")
                .agg(F.min(id_col).alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    roots = link_sets(docs, distinct, keys, words, percent, id_col, text_col)
    named = roots.join(distinct, roots.node == distinct.set_id).select("node", "root", "first")
    lowest = (named.union(distinct.join(roots.select(F.col("root").alias("set_id")).distinct(), "set_id")
                          .select("set_id", "set_id", "first"))
              .groupBy("root").agg(F.min("first").alias("lowest")))
    linked = (roots.union(roots.select("root", "root").distinct()).join(lowest, "root")
              .select(F.col("node").alias("set_id"), "lowest"))
    alone = distinct.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("lowest", "first").alias("component_id"))
    return digests.join(alone, "set_id", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def index_texts(docs: DataFrame, words: int, percent: int, id_col: str,
                text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every text's id, ``n_shingles``, ``set_id`` and ``sketch``, and the index: ``key``, ``set_id`` and set size ``n``.

    Equal sets share their ``set_id`` and are indexed once. One pass writes both.
    """
    spark = docs.sparkSession

    def count(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for _, texts in found:
            grams = GramSets(texts, words).grams
            grams, times = np.unique(grams[grams < COUNTED], return_counts=True)
            yield [[None] * len(grams), grams.view(np.int64), times]

    path = scratch_path(spark, "shared-grams")
    (scan_texts(docs, id_col, text_col, "gram long, times long", count)
     .groupBy("gram").agg(F.sum("times").alias("times")).filter("times > 1").write.parquet(path))
    counted = spark.read.parquet(path)
    tables = spark.sparkContext.broadcast(
        (tuple(bit_table(counted, "gram")), tuple(bit_table(counted.filter(F.col("times") > FREQUENT), "gram"))))

    def index(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, texts in found:
            sets = GramSets(texts, words)
            keys, owner = index_keys(sets, *(BitTable(*table) for table in tables.value), percent)
            names = sets.fingerprints()
            yield [ids, np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int64), names, sets.sizes,
                   sets.sketches()]
            yield [[None] * len(keys), np.ones(len(keys), np.int32), keys, names[owner], sets.sizes[owner],
                   pa.nulls(len(keys), pa.list_(pa.int64()))]

    path = scratch_path(spark, "text-index")
    (scan_texts(docs, id_col, text_col, "is_key int, key long, set_id long, n_shingles long, sketch array<long>", index)
     .write.partitionBy("is_key").parquet(path))
    stored = spark.read.parquet(path)
    return (stored.filter("is_key = 0").select(id_col, "n_shingles", "set_id", "sketch"),
            stored.filter("is_key = 1").select("key", "set_id", F.col("n_shingles").alias("n")).distinct())


def link_sets(docs: DataFrame, distinct: DataFrame, keys: DataFrame, words: int, percent: int, id_col: str,
              text_col: str) -> DataFrame:
    """``node`` and ``root`` of every set that links with another.

    The smallest set under a key leads it. First each set meets the leaders
    of its keys; that joins most copies of a text at a cost linear in their
    number. Then sets under one key that are still apart meet each other.
    Pairs whose sketches differ too much are left out before they are stored.
    """
    spark = docs.sparkSession
    several = keys.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("n", "set_id")).alias("lead"))
    busy = keys.join(several.filter("members > 1"), "key")
    path = scratch_path(spark, "text-candidates")
    busy.write.parquet(path)
    busy = spark.read.parquet(path)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose sets are similar enough."""
        for side in "ab":
            pairs = pairs.join(distinct.select(F.col("set_id").alias(side), F.xxhash64("first").alias(f"at_{side}")), side)
        # Once stored, the pairs' size is known: as long as they are small, they go to the sets, not the sets to them.
        path = scratch_path(spark, "text-pairs")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        x, y = (sets_of(docs, pairs.select(F.col(f"at_{side}").alias("at")).distinct(), words, id_col, text_col)
                .select(F.col("set_id").alias(side), F.col("at").alias(f"at_{side}"), F.col("grams").alias(f"grams_{side}"))
                for side in "ab")
        y = y.join(pairs.select("b", "at_b").distinct(), ["b", "at_b"], "left_semi")
        both = pairs.join(x, ["a", "at_a"]).join(y, ["b", "at_b"])
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        return both.filter(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b")

    sketches = distinct.select("set_id", "sketch")
    to_lead = (busy.select(F.col("set_id").alias("a"), "n", F.col("lead.set_id").alias("b"), F.col("lead.n").alias("m"))
               .filter(f"a != b and 100 * least(n, m) >= {percent} * greatest(n, m)").distinct()
               .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
               .filter(may_be_similar(percent)).select("a", "b"))
    path = scratch_path(spark, "text-links")
    verified(to_lead).write.parquet(path)
    links = spark.read.parquet(path)
    roots = connected_components(links)
    left = busy.select("key", "set_id", "n").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    apart = left.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    # Near copies share many keys. A pair that also shares one of the keys just before this one is left to that key,
    # so the smallest shared key always keeps it and few others do.
    own_keys = Window.partitionBy("set_id").orderBy("key")
    left = left.join(apart.select("key"), "key").join(sketches, "set_id").select(
        "set_id", "key", "n", "root", "sketch", *[F.lag("key", back).over(own_keys) for back in (1, 2, 3)])
    one = left.toDF("a", "key", "n", "root", "sketch_a", "a1", "a2", "a3")
    other = left.toDF("b", "key", "m", "root_b", "sketch_b", "b1", "b2", "b3")
    met = " or ".join(f"coalesce({before} in (b1, b2, b3), false)" for before in ("a1", "a2", "a3"))
    rest = (one.join(other, "key").filter(f"a < b and root != root_b and not ({met})").filter(may_be_similar(percent))
            .select("a", "b").distinct()
            .join(to_lead.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = scratch_path(spark, "text-links")
    verified(rest).write.parquet(more)
    more = spark.read.parquet(more)
    return connected_components(links.union(more)) if more.take(1) else roots


def sets_of(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``at`` (the hashed id), ``set_id`` and ``grams`` of the texts whose ``at`` is among ``wanted``.

    A bit table chooses them while scanning, so that no set is stored. It
    lets a few other texts through, among them copies of wanted ones; join on
    ``at`` and ``set_id`` to leave those out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(bit_table(wanted, "at")))
    tagged = docs.select(F.xxhash64(id_col).alias("at"), F.col(text_col).alias("text"))

    def collect(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, texts in found:
            chosen = np.flatnonzero(BitTable(*shared.value).holds(np.array(ids, np.int64)))
            if len(chosen):
                sets = GramSets([texts[i] for i in chosen], words)
                yield [[ids[i] for i in chosen], sets.fingerprints(), lists(sets.grams.view(np.int64), sets.borders)]

    return scan_texts(tagged, "at", "text", "set_id long, grams array<long>", collect)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
