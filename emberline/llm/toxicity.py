"""Toxic language by a string kernel that tolerates gaps.

Two strings are similar when they share letter subsequences, even with other
letters in between; each skipped letter lowers the weight. A support vector
machine over this kernel therefore finds insults that are spelled with
inserted characters, symbols or spaces, and new endings of a known stem.

Nyström's method writes the kernel in terms of a few landmark strings. As the
kernel is a sum over subsequences, the trained machine folds into one weight
per subsequence, and scoring a text takes one pass over its letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.samples import fold, labelled_texts, without_copies
from emberline.llm.scans import scan_texts
from emberline.llm.shared import Shared
from emberline.sources.tables import read_table

# Subsequences of four letters that span at most six; each skipped letter counts DECAY.
PATTERNS = [(0, *rest) for rest in combinations(range(1, 6), 3)]
DECAY = 0.4
# Subsequences share this many weights.
SLOTS = 1 << 20
FACTORS = np.array([1, 0x2545F491, 0x9E3779B1, 0x85EBCA77], np.uint32)
# Digits and signs that are read as the letters they stand for.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SPACE = 0xFFFF


def letter_codes() -> np.ndarray:
    """A code per character: 0 for what is skipped, SPACE between words, else the lower-case letter."""
    codes = np.zeros(0x10000, np.uint32)
    for i in range(0x10000):
        char = LOOKALIKES.get(chr(i), chr(i))
        if char.isspace():
            codes[i] = SPACE
        elif char.isalpha():
            codes[i] = ord(char.lower()[0]) % SPACE
    return codes


CODES = letter_codes()


class Letters(NamedTuple):
    """The letters of several texts: codes, and where each word starts and which text holds it."""

    codes: np.ndarray
    starts: np.ndarray
    owner: np.ndarray


def read_letters(texts: list[str | None]) -> Letters:
    """Split texts into words of letters; runs of single letters are read as one word."""
    joined = "\n".join([t or "" for t in texts]) + "\n"
    codes = CODES[np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)]
    text_ends = np.cumsum([len(t or "") + 1 for t in texts])
    kept = np.flatnonzero(codes)
    codes = codes[kept]
    letter = codes != SPACE
    after_space = np.concatenate([[True], ~letter[:-1]])
    places = np.flatnonzero(letter)
    starts = np.flatnonzero(after_space[places]) if len(places) else places
    owner = np.searchsorted(text_ends, kept[places[starts]], side="right")
    single = np.diff(np.append(starts, len(places))) == 1
    spelled = np.concatenate([[False], single[1:] & single[:-1] & (owner[1:] == owner[:-1])])
    return Letters(codes[places], starts[~spelled], owner[~spelled])


def subsequences(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per pattern: the slot at each letter, whether it stays in its word, and its weight."""
    n = len(letters.codes)
    ends = np.repeat(np.append(letters.starts[1:], n), np.diff(np.append(letters.starts, n)))
    left = ends - np.arange(n)
    terms = [letters.codes * factor for factor in FACTORS]
    for pattern in PATTERNS:
        size = max(0, n - pattern[-1])
        mixed = terms[0][:size].copy()
        for term, at in zip(terms[1:], pattern[1:], strict=True):
            mixed += term[at:at + size]
        mixed ^= mixed >> np.uint32(15)
        yield (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(12), left[:size] > pattern[-1], DECAY ** (pattern[-1] - 3)


def word_scores(letters: Letters, weights: np.ndarray) -> np.ndarray:
    """The kernel machine's value for each word; 0 for words like no example."""
    total = np.zeros(len(letters.codes))
    norm = np.zeros(len(letters.codes))
    for slots, inside, decay in subsequences(letters):
        total[:len(slots)] += np.where(inside, weights[slots], 0) * decay
        norm[:len(slots)] += inside * decay**2
    if not len(letters.starts):
        return np.zeros(0)
    return np.add.reduceat(total, letters.starts) / np.sqrt(np.add.reduceat(norm, letters.starts) + 1e-9)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse kernel features of single words: word number, slot and weight."""
    letters = read_letters(words)
    sizes = np.diff(np.append(letters.starts, len(letters.codes)))
    owner = np.repeat(letters.owner, sizes)
    found = [(owner[:len(slots)][inside], slots[inside], np.full(int(inside.sum()), decay))
             for slots, inside, decay in subsequences(letters)]
    rows, slots, weights = (np.concatenate(part) for part in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(rows, weights**2, len(words)))
    return rows, slots, weights / norm[rows]


def train_machine(toxic: dict[str, int], clean: dict[str, int], landmarks: int = 400,
                  penalty: float = 1e-5) -> np.ndarray:
    """Weights per subsequence of a support vector machine that tells two sets of words apart.

    Words come with the number of texts that hold them, most telling first;
    the first of both sets are the landmarks. A word counts by the root of
    its number of texts. The squared hinge loss is minimised by Newton steps
    over the words inside the margin.
    """
    words = [*toxic, *clean]
    share = np.sqrt([*toxic.values(), *clean.values()])
    share[:len(toxic)] /= share[:len(toxic)].sum()
    share[len(toxic):] /= share[len(toxic):].sum()
    rows, slots, weights = word_features(words)
    chosen = np.concatenate([np.arange(min(len(toxic), landmarks // 2)),
                             len(toxic) + np.arange(min(len(clean), landmarks // 2))])
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    of_landmark = place[rows] >= 0
    used, column = np.unique(slots[of_landmark], return_inverse=True)
    basis = np.zeros((len(chosen), len(used)))
    np.add.at(basis, (place[rows[of_landmark]], column), weights[of_landmark])
    at = np.minimum(np.searchsorted(used, slots), len(used) - 1)
    known = used[at] == slots
    kernel = np.zeros((len(words), len(chosen)))
    for i, line in enumerate(basis):
        kernel[:, i] = np.bincount(rows[known], weights[known] * line[at[known]], len(words))
    values, vectors = np.linalg.eigh(kernel[chosen])
    strong = values > 1e-6 * values[-1]
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel @ root
    bad = np.arange(len(words)) < len(toxic)
    # Toxic words should reach 1 and clean ones stay at or below 0, the value of an unknown word.
    inside, plane = np.ones(len(words), bool), np.zeros(features.shape[1])
    for _ in range(30):
        x, w = features[inside], share[inside, None]
        new = np.linalg.solve(x.T @ (x * w) + penalty * np.eye(len(plane)), x.T @ (w[:, 0] * bad[inside]))
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
        values = features @ plane
        inside = np.where(bad, values < 1, values > 0)
    folded = np.zeros(SLOTS, np.float32)
    folded[used] = (root @ plane) @ basis
    return folded


def marked_words(texts: DataFrame, most_words: int) -> tuple[dict[str, int], dict[str, int]]:
    """Words that mark toxic sentences, and words of clean ones, with their numbers of texts.

    A label covers a whole text, most of whose words are harmless. A group of
    five letters marks insults if toxic texts hold it far more often than
    chance would have it; words with such a group are the toxic examples.
    """
    words = (texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .filter("length(word) > 2").groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .filter("length(word) < 40").persist())
    counted = letter_groups(words).groupBy("gram").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    total = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not total[0] or not total[1]:
        words.unpersist()
        return {}, {}
    share = total[0] / (total[0] + total[1])
    # How much likelier the counts are if the group prefers toxic texts than if it doesn't.
    evidence = (F.col("t") * F.log(F.col("t") / (F.col("t") + F.col("c")) / share)
                + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c")) / (1 - share)))
                .otherwise(0.0))
    marks = counted.filter((F.col("t") > 8 * share / (1 - share) * F.col("c")) & (evidence > math.log(total[2]) + 2))
    marks = marks.orderBy(F.desc(evidence), "gram").limit(2000)
    flagged = letter_groups(words).join(F.broadcast(marks.select("gram")), "gram").select("word").distinct()
    toxic = (words.join(F.broadcast(flagged), "word").filter("toxic > 1 and clean <= toxic / 8")
             .orderBy(F.desc("toxic"), "word").limit(most_words).select("word", "toxic").collect())
    clean = (words.filter("toxic <= clean * 4 + 2").join(F.broadcast(flagged), "word", "left_anti")
             .orderBy(F.desc(F.col("clean") >= 20), F.xxhash64("word")).limit(4 * most_words).select("word", "clean").collect())
    words.unpersist()
    return dict(map(tuple, toxic)), {word: max(n, 1) for word, n in clean}


def letter_groups(words: DataFrame) -> DataFrame:
    """A row for each five neighbouring letters of a word, its start and end counting as letters."""
    return words.select("*", F.explode(F.expr(
        "transform(sequence(1, length(word) - 2), i -> substr(concat('<', word, '>'), i, 5))")).alias("gram"))


class ToxicityModel(NamedTuple):
    """A weight per subsequence, the value from which a text is toxic, and the slope of its score."""

    weights: np.ndarray
    limit: float
    slope: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """Each text's most toxic word's value; texts without words have the lowest."""
        letters = read_letters(texts)
        highest = np.full(len(texts), -1.0)
        np.maximum.at(highest, letters.owner, word_scores(letters, self.weights))
        return highest


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 3000, most_words: int = 4000,
                 label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most ``most_docs`` labelled texts of each class.

    The limit is the value that separates the two classes of texts best.
    Without examples of both classes every text scores 0.
    """
    texts = without_copies(labelled_texts(docs, labels, label_col, most_docs, id_col, text_col),
                           id_col, "text").persist()
    toxic, clean = marked_words(texts, most_words)
    if not toxic or not clean:
        texts.unpersist()
        return ToxicityModel(np.zeros(SLOTS, np.float32), 1.0, 1e9)
    model = ToxicityModel(train_machine(toxic, clean), 0.0, 1.0)
    label = {r[0]: r.label for r in texts.select(id_col, "label").collect()}
    found = text_margins(texts, model, id_col, "text").collect()
    texts.unpersist()
    values = np.array([margin for _, margin in found])
    side = np.array([label[doc] for doc, _ in found])
    order = np.argsort(values)
    values, side = values[order], side[order]
    # Errors if texts from the i-th on were called toxic, as shares of each class.
    missed = np.concatenate([[0], np.cumsum(side)]) / max(1, side.sum())
    false = np.concatenate([np.cumsum((1 - side)[::-1])[::-1], [0]]) / max(1, (1 - side).sum())
    best = np.flatnonzero(missed + 4 * false == (missed + 4 * false).min())
    at = int(best[len(best) // 2])
    limit = (max(values[max(at - 1, 0)], 0.0) + max(values[min(at, len(values) - 1)], 0.1)) / 2
    spread = np.median(np.abs(values - limit))
    return ToxicityModel(model.weights, float(limit), 3 / max(float(spread), 1e-6))


def text_margins(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    shared = Shared(docs.sparkSession, model)

    def score(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, texts in found:
            yield [ids, shared.value.margins(texts)]

    return scan_texts(docs, id_col, text_col, "margin double", score)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every whole text.

    A text is as toxic as its most toxic word. Null and empty texts get the
    lowest score.
    """
    above = F.lit(model.slope) * (F.col("margin") - F.lit(model.limit))
    score = 1 / (1 + F.exp(-F.greatest(F.least(above, F.lit(30.0)), F.lit(-30.0))))
    return (text_margins(docs, model, id_col, text_col).withColumn("score", score)
            .select(id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a machine that never saw the labels of the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
