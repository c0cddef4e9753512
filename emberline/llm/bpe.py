"""Byte-level BPE by a trie walk over distinct words, and decoding.

A BPE encoding is fixed by its last tokens: if ``t`` is the last token of a
prefix, the rest of the encoding is that of the prefix without ``t``. So one
token per trie node describes the encodings of all words below it. Distinct
words in byte order are the trie's leaves in depth-first order, and the path
to the current leaf is all that has to be kept: words that share a prefix
share its states, which are computed once.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.scans import scan_texts
from emberline.llm.tokens import PieceEncoder, id_lists, vocabulary_file
from emberline.sources.tables import read_table

# How this vocabulary splits text into words before merging; its published pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pairs of tokens whose compatibility one Python worker remembers.
KNOWN_PAIRS = 2_000_000

ROUND_TRIP = "n_tokens long, ids_sha256 string, decoded_sha256 string"

_codecs: dict[str, BytePairCodec] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = {name: bytes(letters[c] for c in name) for name in spec["model"]["vocab"]}
        self.ids = {as_bytes[name]: i for name, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: b for b, i in self.ids.items()}
        self.strings |= {i: name.encode() for name, i in self.specials.items()}
        # Per token: when it is merged (-1: a single byte), and from which two tokens.
        self.born = dict.fromkeys(self.strings, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for when, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[as_bytes[left]], self.ids[as_bytes[right]]
            token = self.ids[as_bytes[left] + as_bytes[right]]
            self.born[token], self.parts[token], self.merged[pair] = when, pair, when
        self.longest = max(map(len, self.ids))
        self._apart: dict[tuple[int, int], bool] = {}
        self._words = regex.compile(WORDS)
        self._special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        self.pieces = PieceEncoder(self.encode_strings, True, self.specials)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joined bytes.

        Undoes the merges at the seam, latest first. The tokens stay apart
        unless some pair across the seam would have merged before the tokens
        on its sides grew past it; of equal merges the leftmost comes first.
        """
        before = len(self.merged)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if self.born[left] > self.born[right]:
                before = self.born[left]
                left = self.parts[left][1]
            elif self.born[right] >= 0:
                before = self.born[right] + 1
                right = self.parts[right][0]
            else:
                return True

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The ids of each distinct word, walking their trie depth first."""
        ids, apart, longest, encoded = self.ids, self._apart, self.longest, {}
        if len(apart) > KNOWN_PAIRS:
            apart.clear()
        path: list[int] = []  # path[i]: last token of the current word's first i + 1 bytes
        starts: list[int] = []  # where that token starts
        previous = b""
        for word in sorted(set(words)):
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del path[shared:], starts[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = path[start - 1], token
                        if pair not in apart:
                            apart[pair] = self.stay_apart(*pair)
                        if not apart[pair]:
                            continue
                    path.append(token)
                    starts.append(start)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(path[end - 1])
                end = starts[end - 1]
            encoded[word] = tokens[::-1]
            previous = word
        return encoded

    def encode_strings(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of many strings, which share one trie."""
        split = [self._split(text) for text in texts]
        encoded = self.encode_words(w for words in split for w in words if isinstance(w, bytes))
        for words in split:
            yield [i for w in words for i in (encoded[w] if isinstance(w, bytes) else (w,))]

    def _split(self, text: str) -> list[bytes | int]:
        """A string's words as bytes, with special tokens as their ids."""
        words: list[bytes | int] = []
        at = 0
        for special in self._special.finditer(text):
            words += [w.encode() for w in self._words.findall(text[at:special.start()])]
            words.append(self.specials[special[0]])
            at = special.end()
        return words + [w.encode() for w in self._words.findall(text[at:] if at else text)]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, array("I", packed))).decode("utf-8", "replace")


def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per Python worker."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id column and ``ids`` (array<int>) of every whole text.

    Null and empty texts have no ids. Repeated rows are encoded each. Other
    columns of ``docs`` are left out.
    """
    def encode(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        for names, texts in found:
            yield [names, id_lists(codec(vocabulary).pieces.encode_all(texts))]

    return scan_texts(docs, id_col, text_col, "ids array<int>", encode)


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """The id column and ``text`` of every row's ids; null ids give empty text."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(vocabulary).decode(array("I", ids or []).tobytes())
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(decode, f"`{id_col}` {kind}, text string")


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids again, and fingerprint both.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), both in lower-case hex. Null texts count as empty.
    Doing both steps in one task keeps the ids out of Spark's row format.
    """
    def check(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        words = codec(vocabulary)
        for names, texts in found:
            packed = words.pieces.encode_all(texts)
            yield [names, [len(ids) // 4 for ids in packed],
                   [hashlib.sha256(ids).hexdigest() for ids in packed],
                   [hashlib.sha256(words.decode(ids).encode()).hexdigest() for ids in packed]]

    return scan_texts(docs, id_col, text_col, ROUND_TRIP, check)


def bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Round-trip fingerprints of every document under a byte-level vocabulary.

    ``vocabulary`` defaults to byte_bpe_50k.json (see vocabulary_file()).
    """
    return round_trip(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_file())
