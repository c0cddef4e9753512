"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its
length. The machine weighs every feature and every pair of features; a pair's
weight is the product of two short vectors, so pairs never seen together get a
sensible weight too. The sum over all pairs needs no loop over pairs: it is
half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.samples import fold, labelled_texts, without_copies
from emberline.llm.scans import hash_words, lists, scan_texts
from emberline.llm.shared import Shared
from emberline.sources.tables import read_table

WORD_SLOTS = 1 << 13
# Upper borders of the levels of each statistic.
LEVELS = {
    "words": [5, 20, 50, 100, 300, 1000, 5000],
    "word_bytes": [2, 3, 4, 5, 6, 8, 12],
    "distinct_words": [0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.8],
    "repeated_neighbours": [0.001, 0.01, 0.05, 0.1, 0.3, 0.5, 0.9],
    "capitals": [0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7],
    "signs": [0.002, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3],
    "digits": [0.001, 0.005, 0.01, 0.03, 0.1, 0.2, 0.5],
    "lines": [0.0005, 0.001, 0.002, 0.005, 0.01, 0.03, 0.1],
}
SLOTS = WORD_SLOTS + 8 * len(LEVELS)

CAPITALS, DIGITS, SIGNS = (np.zeros(256, np.int64) for _ in range(3))
CAPITALS[65:91] = 1
DIGITS[48:58] = 1
SIGNS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'"]] = 1


class Features(NamedTuple):
    """Sparse features of several texts: for each text from ``starts[i]`` on, slots and values."""

    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def structure(texts: list[str | None], words) -> list[np.ndarray]:
    """The statistics named in LEVELS, one array over the texts for each."""
    n = len(texts)
    raws = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*raws, b""]), np.uint8)
    starts = np.cumsum([0, *[len(r) + 1 for r in raws[:-1]]])
    size = np.maximum(1, np.array([len(r) for r in raws]))
    count = np.bincount(words.owner, minlength=n)
    some = np.maximum(1, count)
    order = np.lexsort((words.hashes, words.owner))
    hashes, owner = words.hashes[order], words.owner[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    beside = (words.hashes[1:] == words.hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    share = [np.add.reduceat(table[data], starts) / size for table in (CAPITALS, SIGNS, DIGITS)]
    lines = np.array([r.count(b"\n") for r in raws]) / size
    return [count, np.bincount(words.owner, words.sizes, n) / some,
            np.bincount(owner, first, n) / some, np.bincount(words.owner[1:], beside, n) / some, *share, lines]


def features(texts: list[str | None]) -> Features:
    """Each text's distinct hashed words, scaled to length 1, and one slot per statistic."""
    words, n = hash_words(texts, fold_case=True), len(texts)
    slots = np.unique(words.owner * WORD_SLOTS + (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    owner = slots // WORD_SLOTS
    value = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=n)))
    levels = [WORD_SLOTS + 8 * i + np.searchsorted(borders, found, side="left")
              for i, (borders, found) in enumerate(zip(LEVELS.values(), structure(texts, words), strict=True))]
    owner = np.concatenate([owner, np.tile(np.arange(n), len(levels))])
    order = np.argsort(owner, kind="stable")
    return Features(np.searchsorted(owner[order], np.arange(n)),
                    np.concatenate([slots % WORD_SLOTS, *levels])[order],
                    np.concatenate([value[slots // WORD_SLOTS], np.ones(n * len(levels))])[order])


class QualityModel(NamedTuple):
    """The offset, and per slot a weight and a short vector of factors."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, found: Features) -> np.ndarray:
        """Linear part plus all weighted pairs, in time linear in the number of features."""
        scaled = self.factors[found.slots] * found.values[:, None]
        sums = np.add.reduceat(scaled, found.starts)
        squares = np.add.reduceat(scaled**2, found.starts)
        return (self.offset + np.add.reduceat(self.weights[found.slots] * found.values, found.starts)
                + 0.5 * (sums**2 - squares).sum(axis=1))


def train(found: Features, good: np.ndarray, rank: int = 4, rounds: int = 12, batch: int = 64,
          rate: float = 0.1, penalty: float = 1e-4) -> QualityModel:
    """Minimise the logistic loss, both classes weighing the same, by adaptive gradient steps."""
    draw = np.random.default_rng(7)
    ends = np.append(found.starts[1:], len(found.slots))
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    table = np.hstack([np.zeros((SLOTS, 1)), draw.normal(0, 0.05, (SLOTS, rank))])
    offset, seen = 0.0, np.full(table.shape, 1e-6)
    for _ in range(rounds):
        order = draw.permutation(len(good))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            take = np.concatenate([np.arange(found.starts[i], ends[i]) for i in rows])
            sizes = ends[rows] - found.starts[rows]
            part = Features(np.cumsum(sizes) - sizes, found.slots[take], found.values[take])
            logits = QualityModel(offset, table[:, 0], table[:, 1:]).logits(part)
            slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - good[rows]) * weight[rows] / len(rows)
            scaled = table[part.slots, 1:] * part.values[:, None]
            others = np.repeat(np.add.reduceat(scaled, part.starts), sizes, axis=0) - scaled
            change = np.repeat(slope, sizes)[:, None] * part.values[:, None] * np.hstack(
                [np.ones((len(take), 1)), others])
            used, place = np.unique(part.slots, return_inverse=True)
            gradient = np.stack([np.bincount(place, column, len(used)) for column in change.T], axis=1)
            gradient += penalty * table[used]
            seen[used] += gradient**2
            table[used] -= rate * gradient / np.sqrt(seen[used])
            offset -= rate * slope.sum()
    return QualityModel(offset, table[:, 0].copy(), table[:, 1:].copy())


def fit_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, most_docs: int = 3000,
                label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``most_docs`` labelled texts of each class.

    Features are made by Spark; only they reach the driver. The offset is set
    so that a score of ``threshold`` separates the classes best. Without
    examples of both classes every text scores ``threshold``.
    """
    texts = without_copies(labelled_texts(docs, labels, label_col, most_docs, id_col, text_col), id_col, "text")
    tagged = texts.select(F.struct(id_col, "label").alias("row"), "text")

    def extract(blocks: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for rows, block in blocks:
            found = features(block)
            ends = np.append(found.starts, len(found.slots))
            yield [rows, lists(found.slots, ends), lists(found.values, ends)]

    rows = scan_texts(tagged, "row", "text", "slots array<bigint>, values array<double>", extract).collect()
    rows.sort(key=lambda r: (r.row[0] is None, r.row[0]))
    neutral = float(np.log(threshold / (1 - threshold)))
    good = np.array([r.row.label == 1 for r in rows], bool)
    if not good.any() or good.all():
        return QualityModel(neutral, np.zeros(SLOTS), np.zeros((SLOTS, 1)))
    sizes = np.array([len(r.slots) for r in rows])
    found = Features(np.cumsum(sizes) - sizes, np.concatenate([r.slots for r in rows]),
                     np.concatenate([r["values"] for r in rows]))
    model = train(found, good)
    logits = model.logits(found)
    order = np.argsort(logits)
    lost = np.concatenate([[0], np.cumsum(good[order])]) / good.sum()
    kept = np.concatenate([np.cumsum(~good[order][::-1])[::-1], [0]]) / (~good).sum()
    best = np.flatnonzero(lost + kept == (lost + kept).min())
    at = int(best[len(best) // 2])
    border = (logits[order][max(at - 1, 0)] + logits[order][min(at, len(order) - 1)]) / 2
    return model._replace(offset=model.offset + neutral - float(border))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    Null and empty texts are scored by their structure alone.
    """
    shared = Shared(docs.sparkSession, model)

    def score(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, texts in found:
            scores = 1 / (1 + np.exp(-np.clip(shared.value.logits(features(texts)), -30, 30)))
            yield [ids, scores, (scores >= threshold).astype(np.int32)]

    return scan_texts(docs, id_col, text_col, "score double, predicted int", score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a machine that never saw the labels of the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.filter(fold("doc_id", 4) != 2))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
