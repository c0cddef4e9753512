"""Token ids of whole texts, with repeated pieces of text encoded once.

Natural text repeats its words. A tokenizer never joins what stands on the two
sides of a word gap, so a text can be cut before its single spaces, each
distinct piece encoded once, and the text's ids put together from the pieces'
ids. The result equals encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# Where white space meets white space, only a space between two visible characters is a safe cut.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# Pieces that one Python worker keeps; beyond that its cache starts afresh.
CACHE_PIECES = 1_500_000
# New pieces that a tokenizer is given at once.
PIECES_AT_ONCE = 65_536

_encoders: dict[tuple[str, bool], PieceEncoder] = {}


class UnsafeCut(Exception):
    """A space stands beside other white space, which may belong to the same token."""


class Pieces(dict):
    """Numbers of distinct pieces of text, in the order in which they are first looked up, and their ids."""

    def __init__(self, before: str):
        super().__init__()
        self._before = before
        self._new: list[str] = []
        self._ids, self._ends = array("I"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        if self._before and (not piece or piece[0].isspace()):
            raise UnsafeCut
        self[piece] = number = len(self)
        self._new.append(self._before + piece)
        return number

    def learn(self, encode_pieces: Callable[[list[str]], Iterable[Iterable[int]]]) -> None:
        """Encode the pieces looked up since the last call."""
        new, self._new = self._new, []
        for at in range(0, len(new), PIECES_AT_ONCE):
            for ids in encode_pieces(new[at:at + PIECES_AT_ONCE]):
                self._ids.extend(ids)
                self._ends.append(len(self._ids))

    def ids_of(self, numbers: list[int], borders: list[int]) -> list[bytes]:
        """The packed ids of each run of pieces between two ``borders``."""
        ends, at = np.frombuffer(self._ends, np.int64), np.array(numbers, np.int64)
        starts = ends[at]
        sizes = ends[at + 1] - starts
        done = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts - done[:-1], sizes) + np.arange(done[-1])
        packed = np.frombuffer(self._ids, np.uint32)[places].tobytes() if len(places) else b""
        cuts = (4 * done[borders]).tolist()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class PieceEncoder:
    """Encodes texts from cached pieces; ids come packed as unsigned 32-bit integers.

    ``encode_pieces`` gives the ids of many strings at once. With
    ``keeps_spaces`` a word's leading space is part of its token, as in
    byte-level vocabularies; without it white space is dropped. A text that
    holds one of ``specials`` is encoded in one piece.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[Iterable[int]]],
                 keeps_spaces: bool, specials: Iterable[str]):
        self._encode_pieces, self._keeps_spaces = encode_pieces, keeps_spaces
        self._specials = tuple(specials)
        self._forget()

    def _forget(self) -> None:
        self._words, self._runs = Pieces(" " if self._keeps_spaces else ""), Pieces("")

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; none for null or empty text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text. What is new in all of them is encoded together."""
        if len(self._words) + len(self._runs) > CACHE_PIECES:
            self._forget()
        words, runs, word_borders, run_borders, whole = [], [], [0], [0], {}
        for i, text in enumerate(texts):
            if text and any(special in text for special in self._specials):
                whole[i] = pack_ids(next(iter(self._encode_pieces([text]))))
            elif text and self._keeps_spaces:
                first, *rest = text.split(" ")
                try:
                    words.extend(map(self._words.__getitem__, rest))
                    runs.append(self._runs[first])
                except UnsafeCut:
                    del words[word_borders[-1]:]
                    runs.extend(map(self._runs.__getitem__, SAFE_CUT.split(text)))
            elif text:
                words.extend(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))
            word_borders.append(len(words))
            run_borders.append(len(runs))
        self._words.learn(self._encode_pieces)
        self._runs.learn(self._encode_pieces)
        found = zip(self._runs.ids_of(runs, run_borders), self._words.ids_of(words, word_borders), strict=True)
        return [whole.get(i, first + rest) for i, (first, rest) in enumerate(found)]


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def id_lists(packed: Iterable[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow list column."""
    packed = list(packed)
    ends = np.cumsum([0, *[len(ids) // 4 for ids in packed]], dtype=np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_encoder(path: str, keeps_spaces: bool) -> PieceEncoder:
    """The encoder of a `tokenizers` file, loaded once per Python worker."""
    if (path, keeps_spaces) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _encoders[path, keeps_spaces] = PieceEncoder(
            lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)),
            keeps_spaces, [t.content for t in tokenizer.get_added_tokens_decoder().values()])
    return _encoders[path, keeps_spaces]
