"""Packing documents into training sequences of a fixed size, in order.

Sequences may be cut at the end of a document or sentence, or, at a higher
price, within a long sentence. Dynamic programming finds the cuts with the
least padding plus cut prices. The cheapest start of a sequence that ends at
a given cut is the minimum over a sliding window, which a monotone queue
keeps, so the work grows with the number of possible cuts only.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.bpe import codec
from emberline.llm.scans import scan_texts
from emberline.llm.tokens import library_encoder, pack_ids, vocabulary_file
from emberline.sources.tables import read_table

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

# Prices of cuts, in tokens of padding: within a document, and within a sentence.
SENTENCE_CUT = 1.0
INNER_CUT = 6.0
# Possible cuts inside a sentence lie this many tokens apart.
INNER_STEP = 256


def choose_cuts(ends: list[int], prices: list[float], size: int, opened: int) -> list[int]:
    """The token positions at which sequences end, in order.

    ``ends`` are the ascending positions of possible cuts, at most ``size``
    apart, ``prices`` what each costs. The current sequence already holds
    ``opened`` tokens. What follows the last chosen cut stays open, so no
    padding is charged for it.
    """
    places, cost, came = [-opened], [0.0], [-1]
    keys = [-float(opened)]  # cost + position: what a sequence's start adds to the total
    window = deque([0])  # possible starts within reach, by ascending key
    for end, price in zip(ends, prices, strict=True):
        while end - places[window[0]] > size:
            window.popleft()
        start = window[0]
        now = keys[start] + size - end + price
        places.append(end)
        cost.append(now)
        came.append(start)
        keys.append(now + end)
        while window and keys[window[-1]] > now + end:
            window.pop()
        window.append(len(places) - 1)
    at = min(range(bisect_left(places, places[-1] - size), len(places)), key=cost.__getitem__)
    chosen = []
    while at > 0:
        chosen.append(places[at])
        at = came[at]
    return chosen[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, size: int,
                  opened: int) -> tuple[list[int], list[float]]:
    """Positions and prices of the cuts allowed in a stream of ids."""
    step = min(INNER_STEP, size)
    price = np.full(len(ids) + 1, np.inf)
    price[step::step] = INNER_CUT
    price[min(size - opened, len(ids))] = INNER_CUT  # where the open sequence is full
    price[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    price[doc_ends] = 0.0
    price[0] = 0.0 if opened else np.inf
    places = np.flatnonzero(np.isfinite(price))
    return places.tolist(), price[places].tolist()


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into pieces and give each a place in a sequence.

    One row per piece: the id column; ``start``, the document's ids before it;
    ``length``; ``ids_crc32`` of its ids as unsigned 32-bit integers;
    ``doc_tokens``, the document's ids with the closing ``end_id``;
    ``sequence_id``; ``offset`` in that sequence. Null and empty texts hold
    the closing id alone. Repeated rows are packed each.

    Each task packs the documents it reads in their order, without a shuffle.
    Its last, unfilled sequence is cut into powers of two, lengths that
    need no padding.
    """

    def pack(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        encoder, closing = library_encoder(tokenizer, keeps_spaces=True), pack_ids([end_id])
        ends_sentence = sentence_ends(tokenizer)
        sequence, opened = TaskContext.get().partitionId() << 40, 0
        waiting: list[tuple] = []  # pieces of the open sequence, with their ids
        for names, texts in found:
            packed = [ids + closing for ids in encoder.encode_all(texts)]
            stream = b"".join(packed)
            doc_ends = np.cumsum([len(p) // 4 for p in packed])
            cuts = choose_cuts(*possible_cuts(np.frombuffer(stream, np.uint32), doc_ends, ends_sentence,
                                              size, opened), size, opened)
            opens = [-opened, *cuts]
            borders = np.unique([0, *doc_ends, *cuts])
            owners = np.searchsorted(doc_ends, borders[:-1], side="right").tolist()
            numbers = np.searchsorted(cuts, borders[:-1], side="right").tolist()
            borders, doc_ends = borders.tolist(), [0, *doc_ends.tolist()]
            done = waiting if cuts else []
            waiting = [] if cuts else waiting
            for a, b, doc, number in zip(borders[:-1], borders[1:], owners, numbers, strict=True):
                ids = stream[4 * a:4 * b]
                (waiting if number == len(cuts) else done).append(
                    (names[doc], a - doc_ends[doc], b - a, zlib.crc32(ids), doc_ends[doc + 1] - doc_ends[doc],
                     sequence + number, a - opens[number], ids))
            sequence, opened = sequence + len(cuts), doc_ends[-1] - opens[-1]
            if done:
                yield columns(done)
        if waiting:
            yield columns(cut_at_powers(waiting, opened))

    return scan_texts(docs, id_col, text_col, PIECES, pack)


def sentence_ends(vocabulary: str) -> np.ndarray:
    """Per token id, whether a sentence or line ends with it."""
    strings = codec(vocabulary).strings
    ends = np.zeros(max(strings) + 1, bool)
    for i, s in strings.items():
        ends[i] = b"\n" in s or s.rstrip()[-1:] in (b".", b"!", b"?")
    return ends


def columns(pieces: list[tuple]) -> list[list]:
    return [list(column) for column in zip(*[p[:7] for p in pieces], strict=True)]


def cut_at_powers(pieces: list[tuple], total: int) -> list[tuple]:
    """Spread the pieces of one unfilled sequence over sequences whose lengths are powers of two."""
    rows, sequence, opened = [], pieces[0][5], 0
    room = 1 << (total.bit_length() - 1)
    for doc, start, length, _, doc_tokens, _, _, ids in pieces:
        at = 0
        while at < length:
            take = min(length - at, room - opened)
            rows.append((doc, start + at, take, zlib.crc32(ids[4 * at:4 * (at + take)]), doc_tokens, sequence, opened))
            at, opened = at + take, opened + take
            if opened == room:
                total -= room
                sequence, opened, room = sequence + 1, 0, 1 << max(total.bit_length() - 1, 0)
    return rows


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json (see vocabulary_file()).
    """
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer or vocabulary_file())
