"""Token counts per section of a document.

A document is encoded once, as a whole, so its counts add up to what a model
is fed. Each token covers a span of the text; the spans are matched with the
sections' spans, and a token that crosses a border goes to one section by a
stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.bpe import codec
from emberline.llm.scans import scan_texts
from emberline.llm.tokens import library_encoder, vocabulary_file
from emberline.sources.tables import read_table

SECTIONS = "section long, start_char long, n_chars long, n_tokens long"


def line_starts(text: str) -> list[int]:
    """Character positions at which a text's lines start; a line keeps its line feed."""
    starts = [0]
    while (found := text.find("\n", starts[-1])) >= 0:
        starts.append(found + 1)
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(text) else starts


def count_by_section(text: str, token_bytes: np.ndarray, starts: list[int], rule: str) -> np.ndarray:
    """Tokens of each section, given every token's length in bytes and the sections' starts.

    ``rule`` "first" gives a border-crossing token to the section of its first
    byte, "last" to that of its last byte.
    """
    borders = np.array(starts, np.int64)
    if not text.isascii():  # from character to byte positions
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        borders = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[borders]
    ends = np.cumsum(token_bytes)
    at = ends - token_bytes if rule == "first" else ends - 1
    return np.bincount(np.searchsorted(borders, at, side="right") - 1, minlength=len(starts))


def count_tokens(docs: DataFrame, vocabulary: str, rule: str = "first", id_col: str = "doc_id",
                 text_col: str = "text", sections=line_starts) -> DataFrame:
    """One row per document and section: its start, length in characters and token count.

    ``sections`` gives a text's section starts in ascending order, the first
    being 0; by default a section is a line. Null and empty texts have one
    section without tokens. Repeated rows are counted each.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule for tokens that cross a border: {rule}")

    def count(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        encoder = library_encoder(vocabulary, keeps_spaces=True)
        strings = codec(vocabulary).strings
        sizes = np.array([len(strings.get(i, b"")) for i in range(max(strings) + 1)], np.int64)
        for ids, texts in found:
            owner, section, first, chars, tokens = [], [], [], [], []
            for doc, text, packed in zip(ids, texts, encoder.encode_all(texts), strict=True):
                starts = sections(text or "")
                owner += [doc] * len(starts)
                section += range(len(starts))
                first += starts
                chars += np.diff([*starts, len(text or "")]).tolist()
                spans = sizes[np.frombuffer(packed, np.uint32)]
                tokens += count_by_section(text or "", spans, starts, rule).tolist()
            yield [owner, section, first, chars, tokens]

    return scan_texts(docs, id_col, text_col, SECTIONS, count)


def tokens_per_line(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every line of every document, to see where a corpus's tokens go.

    ``vocabulary`` defaults to byte_bpe_50k.json (see vocabulary_file()).
    """
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_file())
