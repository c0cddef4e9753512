"""Whole-table scans in Arrow batches, and word hashes computed for a whole batch at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts handled together; keeps a task's arrays small whatever the batch size setting.
TEXTS_AT_ONCE = 512
CHARS_AT_ONCE = 4_000_000

# White space that separates words: space, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# One fixed random 64-bit number per byte; capital A-Z share those of a-z in FOLDED.
EXACT = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers can be undone


def scan_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
               work: Callable[[Iterator[tuple[list, list[str | None]]]], Iterator[list]]) -> DataFrame:
    """Run ``work`` over the ids and whole texts of ``docs``, a block at a time.

    ``work`` takes an iterator over a task's blocks (ids, texts) and yields
    lists of columns: ids first, then those of ``schema``. Extra columns of
    ``docs`` are never read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *[part.split()[0] for part in schema.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                yield batch

        for ids, *rest in work(blocks(noted())):
            columns = [pa.array(ids, kinds[0]), *[c if isinstance(c, pa.Array) else pa.array(c) for c in rest]]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts in blocks of bounded rows and characters (one text at least)."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            ids, texts, size, first = part.column(0).to_pylist(), part.column(1).to_pylist(), 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size > CHARS_AT_ONCE and i > first:
                    yield ids[first:i], texts[first:i]
                    first, size = i, len(text or "")
            if ids[first:]:
                yield ids[first:], texts[first:]


def lists(values: np.ndarray, borders: np.ndarray) -> pa.ListArray:
    """A list column whose i-th list is ``values[borders[i]:borders[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values))


class Words(NamedTuple):
    """The words of several texts, in order: 64-bit hash, text number, length in bytes."""

    hashes: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = int(BASE)) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: list[str | None], fold_case: bool = False) -> Words:
    """Hash every word of every text; words are runs of bytes other than SPACES.

    Equal words have equal hashes everywhere. Null texts have no words.
    """
    data = "\n".join([t or "" for t in texts]).encode("utf-8", "replace")
    lengths = np.array([len((t or "").encode("utf-8", "replace")) + 1 for t in texts], np.int64)
    raw = np.frombuffer(data + b"\n", np.uint8)
    inside = np.concatenate([[False], ~SPACES[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    sizes = ends - starts
    # A word's bytes weighted by powers of BASE from its own start, summed per word.
    scale = powers(len(raw))
    total = np.cumsum((FOLDED if fold_case else EXACT)[raw] * scale)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    inverse = powers(len(raw), pow(int(BASE), -1, 2**64))
    hashes = mix((total[ends - 1] - before) * inverse[starts])
    owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return Words(hashes, owner, sizes)
