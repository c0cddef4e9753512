"""Encoding, token files, packing and per-section counts against the tokenizers library."""

import struct
import zlib

import pytest
from tokenizers import Tokenizer

from emberline.llm.bpe import codec, decode_ids, encode_texts, round_trip
from emberline.llm.packing import pack_documents
from emberline.llm.token_counts import count_tokens
from emberline.llm.token_files import checksum_ids, read_token_files, write_token_files
from emberline.llm.tokens import PieceEncoder, library_encoder, pack_ids, vocabulary_file

# Made-up texts with odd white space, special tokens, accents and repeated words.
TEXTS = [None, "", " ", "a", "The cat's  whiskers.\n\n The end. ", "x\t y \n  z", "été 漢字 🎉 ﬁ", "a<|endoftext|> b",
         "word " * 3000, "aaaaaaaaaaaa bbbb", "The cat's  whiskers.\n\n The end. "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, ids string, start int")


def library_ids(name, text):
    return Tokenizer.from_file(vocabulary_file(name)).encode(text or "", add_special_tokens=False).ids


def test_trie_encoding_equals_the_library(docs):
    encoded = encode_texts(docs, vocabulary_file())
    for row in encoded.collect():
        assert row.ids == library_ids("byte_bpe_50k.json", TEXTS[row.doc_id])
    assert {r.doc_id: r.text for r in decode_ids(encoded, vocabulary_file()).collect()} == {
        i: t or "" for i, t in enumerate(TEXTS)}
    assert round_trip(docs, vocabulary_file()).count() == len(TEXTS) + 1


def test_words_with_a_common_prefix_share_one_walk():
    words = [b" there", b" the", b" then", b" t"]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    for word, ids in codec(vocabulary_file()).encode_words(words).items():
        assert ids == tokenizer.encode(word.decode()).ids


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_join_to_the_whole_text(name, keeps_spaces):
    encoder = library_encoder(vocabulary_file(name), keeps_spaces)
    for text in TEXTS:
        assert encoder.encode(text) == pack_ids(library_ids(name, text))


def test_new_words_of_many_texts_are_encoded_together():
    # Made-up words; those with a common prefix only share their walk if they are encoded in one call.
    calls = []

    def encode(pieces):
        calls.append(pieces)
        return codec(vocabulary_file()).encode_strings(pieces)

    encoder = PieceEncoder(encode, True, ["<|endoftext|>"])
    texts = [f"a there{i} then{i}" for i in range(50)] + TEXTS
    assert encoder.encode_all(texts) == [pack_ids(library_ids("byte_bpe_50k.json", text)) for text in texts]
    assert len(calls) == 3  # words, starts of texts, and the text with a special token
    assert encoder.encode_all(texts[:50]) == [encoder.encode(text) for text in texts[:50]] and len(calls) == 3


def test_packing_covers_each_id_once(docs):
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), vocabulary_file(), size=64).collect()
    for doc, text in enumerate(TEXTS):
        ids, at = [*library_ids("byte_bpe_50k.json", text), 0], 0
        for piece in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids[piece.start:at]))
        assert at == len(ids)
    lengths = {}
    for piece in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    padding = sum(64 - n for n in lengths.values() if n & (n - 1))
    assert max(lengths.values()) <= 64 and padding < 0.02 * sum(lengths.values())


def test_token_files_keep_the_corpus_in_order(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/tokens", vocabulary_file("word_bpe_49k.json"), end_id=2)
    rows = sorted(checksum_ids(read_token_files(spark, f"{scratch}/tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 4])
    at = 0
    for row in rows:
        ids = [*library_ids("word_bpe_49k.json", TEXTS[row.doc_id]), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)


def test_counts_per_line_follow_the_border_rule(spark):
    docs = spark.createDataFrame([(1, "ab\n\n\ncd"), (2, None)], "doc_id long, text string")
    # The three line feeds are two tokens, "\n\n" and "\n"; the first covers the ends of two lines.
    first = {(r.doc_id, r.section): r.n_tokens for r in count_tokens(docs, vocabulary_file()).collect()}
    last = {(r.doc_id, r.section): r.n_tokens for r in count_tokens(docs, vocabulary_file(), "last").collect()}
    total = len(library_ids("byte_bpe_50k.json", "ab\n\n\ncd"))
    assert sum(v for k, v in first.items() if k[0] == 1) == sum(v for k, v in last.items() if k[0] == 1) == total
    assert first[1, 0] == last[1, 0] + 1 and first[2, 0] == 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, vocabulary_file()).count() == 0
    assert round_trip(none, vocabulary_file()).count() == 0
