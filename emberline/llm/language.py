"""Language identification by words first, then ever shorter letter groups.

Known words carry their log frequency in each language. A word never seen is
scored by its letter groups of four; groups never seen fall back to three,
two and one letter. Most words of a text are known, so the letter groups
decide only where word knowledge ends.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.samples import fold, sample_each
from emberline.llm.scans import scan_texts
from emberline.llm.shared import Shared
from emberline.sources.tables import read_table

UNKNOWN = "und"
LONGEST_GROUP = 4
# Scored words and letter groups that one task keeps.
CACHE_ROWS = 600_000


def letters_only(piece: str) -> str:
    """A word's letters and inner marks in lower case; empty if it has no letter."""
    piece = piece.lower()
    return piece if piece.isalpha() else "".join(c for c in piece if c.isalpha())


def letter_groups(word: str, size: int) -> list[str]:
    """Groups of neighbouring letters, with marks for the word's start and end."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(max(1, len(marked) - size + 1))]


class LanguageModel:
    """Log frequencies of words and letter groups, one value per language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], groups: dict[str, np.ndarray]):
        self.languages, self.words, self.groups = languages, words, groups
        self._restart()

    def __getstate__(self) -> tuple:
        return self.languages, self.words, self.groups

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _restart(self) -> None:
        """Rows of one value per language: none at first, then words and groups as texts need them."""
        self._rows = np.zeros((1024, max(1, len(self.languages))))
        self._used = 1  # row 0: nothing known
        self._group_rows: dict[str, int] = {"": 0}
        self._piece_rows: dict[str, int] = {}

    def _add(self, values: np.ndarray) -> int:
        """Store rows and return the number of the first."""
        first, self._used = self._used, self._used + len(values)
        if self._used > len(self._rows):
            self._rows = np.concatenate([self._rows, np.zeros_like(self._rows),
                                         np.zeros((len(values), self._rows.shape[1]))])
        self._rows[first:self._used] = values
        return first

    def _group_row(self, group: str) -> int:
        """The group's row; an unseen group has the mean of the two groups one letter shorter."""
        if group not in self._group_rows:
            value = self.groups.get(group)
            if value is None and len(group) > 1:
                shorter = [self._group_row(group[:-1]), self._group_row(group[1:])]
                value = self._rows[shorter].mean(axis=0)
            self._group_rows[group] = 0 if value is None else self._add(value[None])
        return self._group_rows[group]

    def _learn(self, pieces: set[str]) -> None:
        """Score new words: by word if known, else by the mean of their letter groups."""
        unseen, flat, starts = [], [], []
        for piece in pieces:
            word = letters_only(piece)
            if not word:
                self._piece_rows[piece] = 0
            elif word in self.words:
                self._piece_rows[piece] = self._add(self.words[word][None])
            else:
                unseen.append(piece)
                starts.append(len(flat))
                flat += map(self._group_row, letter_groups(word, LONGEST_GROUP))
        if unseen:
            sums = np.add.reduceat(self._rows[flat], starts, axis=0)
            first = self._add(sums / np.diff([*starts, len(flat)])[:, None])
            self._piece_rows.update(zip(unseen, range(first, first + len(unseen)), strict=True))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN with 0.0 without letters."""
        pieces = (text or "").split()
        if not self.languages or not any(map(letters_only, pieces)):
            return UNKNOWN, 0.0
        if self._used > CACHE_ROWS:
            self._restart()
        try:
            at = list(map(self._piece_rows.__getitem__, pieces))
        except KeyError:
            self._learn(set(pieces).difference(self._piece_rows))
            at = list(map(self._piece_rows.__getitem__, pieces))
        total = self._rows[at].sum(axis=0)
        odds = np.exp(total - total.max())
        return self.languages[int(odds.argmax())], float(odds.max() / odds.sum())


def log_frequencies(counts: dict[str, Counter], languages: list[str]) -> dict[str, np.ndarray]:
    """Per key, its smoothed log frequency in each language, less the mean over languages.

    A key never seen counts the same in all languages. If it counted by a
    language's own total, one learned from few texts would win every rare word.
    """
    totals = np.array([sum(counts[x].values()) + 1 for x in languages], float)
    found = {}
    for key in set().union(*(counts[x] for x in languages)):
        logs = np.log(np.array([counts[x][key] for x in languages]) / totals + 0.1 / totals.max())
        found[key] = logs - logs.mean()
    return found


def fit_languages(labelled: DataFrame, most_docs: int = 6000, most_words: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``most_docs`` labelled texts and ``most_words`` words of each language.

    Words are counted by Spark; only the kept words reach the driver. Rows
    with a null text or language teach nothing, and without rows the model
    calls every text UNKNOWN.
    """
    rows = sample_each(labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                       .select(id_col, text_col, lang_col), lang_col, most_docs)
    words = rows.select(F.col(lang_col).alias("lang"),
                        F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
    ranked = (words.filter("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
              .withColumn("place", F.expr("row_number() over (partition by lang order by n desc, word)"))
              .filter(F.col("place") <= most_words))
    counts: dict[str, Counter] = defaultdict(Counter)
    groups: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n, _ in ranked.collect():
        if n > 1:
            counts[lang][word] = n
        for size in range(1, LONGEST_GROUP + 1):
            for group in letter_groups(word, size):
                groups[lang][group] += 1 + math.log(n)
    languages = sorted(groups)
    if not languages:
        return LanguageModel([], {}, {})
    return LanguageModel(languages, log_frequencies(counts, languages), log_frequencies(groups, languages))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Texts that are null or hold no letter get UNKNOWN and 0. Equal texts get
    equal results; ties go to the language first in the alphabet.
    """
    shared = Shared(docs.sparkSession, model)

    def predict(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for ids, texts in found:
            yield [ids, *map(list, zip(*map(shared.value.predict, texts), strict=True))]

    return scan_texts(docs, id_col, text_col, "lang_pred string, score double", predict)


def language_score(spark: SparkSession, model: LanguageModel, text_col: str = "text") -> Column:
    """The probability of a text's likeliest language, as a column; 0 for null texts and those without letters."""
    shared = Shared(spark, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.predict(text.as_py())[1] for text in texts], pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out third.

    Documents whose fold of three is 1 are held out from learning.
    """
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, fit_languages(docs.filter(fold("doc_id", 3) != 1)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
