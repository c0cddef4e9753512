"""Exact ranked search for texts, over ball trees of sparse term vectors.

A document is a point with one coordinate per query term that it holds. Points
that lie together are grouped into balls, and balls into larger balls. No
point of a ball can score higher than its centre's score plus the query's
length times the ball's radius, so a query opens the most promising ball
first and stops where no ball left can reach the results it has. As a query
sees only its own few terms, the radius is taken in those coordinates alone.
Bounds are rounded up; scores are whole numbers and exact.

Trees are built where the documents lie, one after another in each task, and a
task's results so far prune its next trees. Nothing but results is shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.scans import lists, scan_texts
from emberline.llm.shared import Shared
from emberline.session import scratch_path
from emberline.sources.tables import read_table

# Queries searched together, and the distinct terms at which such a block ends.
QUERIES_AT_ONCE = 256
TERMS_AT_ONCE = 16_384
# The most documents and coordinates in one tree, and documents in one of its leaves.
TREE_ROWS = 8192
TREE_COORDINATES = 4_000_000
LEAF_ROWS = 64

# Terms are runs of letters, digits and all characters beyond ASCII; only A-Z lose their case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, in order, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Points(NamedTuple):
    """Sparse vectors: point ``i`` has its coordinates from ``starts[i]`` on; none is empty."""

    ids: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.slots)))

    def take(self, rows: np.ndarray) -> Points:
        sizes = self.sizes()[rows]
        starts = np.cumsum(sizes) - sizes
        places = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Points(self.ids[rows], starts, self.slots[places], self.values[places])

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Each point's product with a dense vector."""
        return np.add.reduceat(vector[self.slots] * self.values, self.starts)


class BallTree:
    """Balls over ``points``; a coordinate counts ``scale`` times in distances.

    Ball 0 holds all points; ``children`` names a ball's two halves, and is
    empty for a leaf, whose points lie in ``leaves``. ``spread`` is the square
    of the farthest that any of a ball's points lies from its centre, for each
    coordinate.
    """

    def __init__(self, points: Points, scale: np.ndarray):
        self._scale = scale
        self.centres: list[np.ndarray] = []
        self.spread: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, ...]] = []
        self.leaves: dict[int, Points] = {}
        waiting = [(points, -1)]
        while waiting:
            part, parent = waiting.pop()
            if parent >= 0:
                self.children[parent] += (len(self.centres),)
            waiting += [(half, len(self.centres) - 1) for half in self._add(part)]

    def _add(self, points: Points) -> list[Points]:
        """Store the ball around ``points``; returns its halves, or nothing if it makes a leaf."""
        size, count = len(self._scale), len(points.ids)
        scaled = points._replace(values=points.values * self._scale[points.slots])
        centre = np.bincount(scaled.slots, scaled.values, size) / count
        lengths = np.add.reduceat(scaled.values**2, scaled.starts)
        away = lengths + centre @ centre - 2 * scaled.products(centre)
        highest = np.zeros(size)
        np.maximum.at(highest, scaled.slots, scaled.values)
        self.centres.append(centre)
        self.spread.append(np.maximum(centre, highest - centre) ** 2)
        # With room for rounding in the differences of squares.
        self.radii.append(max(0.0, away.max()) + 1e-9 * (lengths.max() + centre @ centre))
        self.children.append(())
        if count <= LEAF_ROWS:
            self.leaves[len(self.centres) - 1] = points
            return []
        # Halve the points along the line from one far from the centre to the one farthest from it.
        one = self._dense(scaled, away.argmax())
        other = self._dense(scaled, (lengths - 2 * scaled.products(one)).argmax())
        order = np.argsort(scaled.products(one - other), kind="stable")
        return [points.take(np.sort(order[:count // 2])), points.take(np.sort(order[count // 2:]))]

    def _dense(self, points: Points, row: int) -> np.ndarray:
        point = points.take(np.array([row]))
        return np.bincount(point.slots, point.values, len(self._scale))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """What each dense query can score at most in each ball, rounded up."""
        weights = np.divide(queries, self._scale, out=np.zeros(queries.shape), where=self._scale > 0)
        radius = np.minimum(np.array(self.radii), (weights > 0) @ np.array(self.spread).T)
        reach = np.sqrt((weights**2).sum(axis=1)[:, None] * radius)
        return (weights @ np.array(self.centres).T + reach) * (1 + 1e-9) + 1


class Results:
    """The ``k`` best (score, document) of one query so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.found: list[tuple[int, int]] = []

    def search(self, tree: BallTree, bounds: np.ndarray, query: np.ndarray) -> int:
        """Take in a tree's best documents, best ball first; returns the number of leaves opened."""
        opened, waiting = 0, [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            if -bound < self.worst():
                break
            for half in tree.children[ball]:
                heapq.heappush(waiting, (-bounds[half], half))
            if ball in tree.leaves:
                opened += 1
                self.add(tree.leaves[ball], query)
        return opened

    def worst(self) -> int:
        return self.found[0][0] if len(self.found) == self.k else 1

    def add(self, points: Points, query: np.ndarray) -> None:
        scores = points.products(query)
        for row in np.flatnonzero(scores >= self.worst()):
            result = int(scores[row]), -int(points.ids[row])
            if len(self.found) < self.k:
                heapq.heappush(self.found, result)
            elif result > self.found[0]:
                heapq.heapreplace(self.found, result)


class Queries(NamedTuple):
    """A block of queries: their ids, how often each holds each term, and the terms' slots."""

    ids: list[int]
    counts: list[Counter]
    slots: dict[bytes, int]

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """One dense row per query: its terms' weights, repeats included."""
        table = np.zeros((len(self.ids), len(self.slots)), np.int64)
        for row, counts in zip(table, self.counts, strict=True):
            for term, count in counts.items():
                row[self.slots[term]] = count * weights[self.slots[term]]
        return table


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; a repeated id counts once, with its smallest text."""
    block = Queries([], [], {})
    rows = items.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(text_col).alias("text"))
    for row in rows.orderBy(id_col).toLocalIterator():
        counts = Counter(terms(row["text"]))
        if not counts:
            continue
        block.ids.append(row[id_col])
        block.counts.append(counts)
        for term in counts:
            block.slots.setdefault(term, len(block.slots))
        if len(block.ids) >= QUERIES_AT_ONCE or len(block.slots) >= TERMS_AT_ONCE:
            yield block
            block = Queries([], [], {})
    if block.ids:
        yield block


class Weights(NamedTuple):
    """What scores need from all documents: how many have terms, their terms, and each slot's weight."""

    documents: int
    total_terms: int
    slots: np.ndarray

    def impacts(self, counts: np.ndarray, terms_of_each: np.ndarray) -> np.ndarray:
        """A term's share in a document's score, from its count there and that document's terms."""
        length = 25 + (75 * terms_of_each * self.documents) // self.total_terms
        return (1_000_000_000 * counts) // (1000 * counts + 8 * length)


def term_counts(docs: DataFrame, queries: Queries, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of terms, and the slots and counts of those that any query holds."""
    shared = Shared(docs.sparkSession, queries.slots)

    def count(blocks: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        slots = shared.value
        for ids, texts in blocks:
            sizes, found, counts, ends = [], [], [], [0]
            for text in texts:
                words = terms(text)
                held = [(slots[term], n) for term, n in Counter(words).items() if term in slots]
                sizes.append(len(words))
                found += [slot for slot, _ in held]
                counts += [n for _, n in held]
                ends.append(len(found))
            borders = np.array(ends)
            yield [ids, pa.array(sizes, pa.int64()), lists(np.array(found, np.int32), borders),
                   lists(np.array(counts, np.int32), borders)]

    path = scratch_path(docs.sparkSession, "term-counts")
    scan_texts(docs, id_col, text_col, "n long, slots array<int>, counts array<int>", count).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def term_weights(counted: DataFrame, size: int) -> Weights:
    """Count the documents that hold each term: one array per partition, not one row per occurrence."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["slot", "documents"])

    documents, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    rows = counted.select("slots").mapInArrow(count, "slot long, documents long")
    for row in rows.groupBy("slot").agg(F.sum("documents").alias("documents")).collect():
        held[row.slot] = row.documents
    return Weights(documents, total, np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64))


def tree_points(batch: pa.RecordBatch, weights: Weights) -> Iterator[Points]:
    """A batch's documents that hold any query term, in pieces of a bounded size."""
    ids, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    slots, counts = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
    ends = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ids):
        before = ends[first - 1] if first else 0
        last = min(first + TREE_ROWS, max(first + 1, int(np.searchsorted(ends, before + TREE_COORDINATES, "right"))))
        held = np.diff(ends[first:last], prepend=before)
        part = slice(before, ends[last - 1])
        if len(held):
            yield Points(ids[first:last], np.cumsum(held) - held, slots[part],
                         weights.impacts(counts[part].astype(np.int64), np.repeat(sizes[first:last], held)))
        first = last


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents that match each item's text best: item id, ``rank``, document id, ``score``.

    A document scores for each term that it shares with the item, repeats in
    the item included: rare terms more than common ones, frequent terms more
    than single ones, and less so in long documents. All of it is whole-number
    arithmetic but for the logarithm in a term's weight. Ties go to the smaller
    id; documents that share no term with an item are no result.

    Null and empty texts match nothing. Documents without an id count in the
    statistics but are never returned; each row of a repeated id is ranked by
    itself. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType.simpleString()
    schema = f"`{item_col}` {kind}, `{id_col}` long, score long"
    found = spark.createDataFrame([], schema)
    for queries in query_blocks(items, item_col, text_col):
        counted = term_counts(docs, queries, id_col, text_col)
        weights = term_weights(counted, len(queries.slots))
        found = found.union(search_trees(counted, queries, weights, k, id_col, schema))
    place = F.row_number().over(Window.partitionBy(item_col).orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(item_col, "rank", id_col, "score")


def search_trees(counted: DataFrame, queries: Queries, weights: Weights, k: int, id_col: str,
                 schema: str) -> DataFrame:
    """Every task's ``k`` best documents for each query."""
    shared = Shared(counted.sparkSession, (queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        table = queries.weighted(weights.slots)
        results = [Results(k) for _ in queries.ids]
        for batch in batches:
            for points in tree_points(batch, weights):
                tree = BallTree(points, weights.slots.astype(float))
                for result, bounds, query in zip(results, tree.bounds(table), table, strict=True):
                    result.search(tree, bounds, query)
        rows = [(i, -doc, score) for i, r in zip(queries.ids, results, strict=True) for score, doc in r.found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             [part.split()[0].strip("`") for part in schema.split(", ")])

    rows = counted.filter(F.col(id_col).isNotNull() & (F.size("slots") > 0))
    return rows.select(F.col(id_col).cast("long"), "n", "slots", "counts").mapInArrow(search, schema)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
