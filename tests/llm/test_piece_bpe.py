"""Piece encoding against the reference library; word lists and texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from granary.llm import piece_bpe
from granary.llm.piece_bpe import PieceEncoder, piece_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = ["", " ", "   ", "a", "  two  spaces  ", "line\nbreak\ttab\r\n", "▁ ▁▁x", "</s> <unk> <0x41>", "\x00", "日本語🎉 ß",
             "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", " " * 1000, "ab" * 5000, "ᚠᛇᚻ"]


@pytest.fixture(scope="module")
def pair():
    return PieceEncoder(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library_on_odd_and_random_texts(pair):
    ours, theirs = pair
    pick = random.Random(5)
    texts = ODD_TEXTS + ["".join(pick.choices("aeinrsth  ▁\n.,'0é日🎉", k=pick.randrange(30))) for _ in range(5000)]
    for text in texts:
        ids = ours.encode(text)
        assert ids == theirs.encode(text), repr(text)
        assert ours.decode(ids) == theirs.decode(ids), repr(text)


def test_known_segments_stay_few_and_right(pair, monkeypatch):
    monkeypatch.setattr(piece_bpe, "_KEPT_SEGMENTS", 3)
    ours = PieceEncoder(MODEL)
    for text in ["one two three four five one two", "x" * 100 + " two", "six seven eight two one"]:
        assert ours.encode(text) == pair[1].encode(text)
        assert len(ours._known) <= 3 and max(map(len, ours._known)) <= 64
    assert ours.numerals([0, 2, 31999]) == "0 2 31999" and ours.numerals([]) == ""


def test_any_ids_decode_as_in_the_library(pair):
    ours, theirs = pair
    pick = random.Random(6)
    for _ in range(5000):
        ids = [pick.choice([0, 1, 2, 28705, pick.randrange(3, 259), pick.randrange(259, 32000)]) for _ in range(pick.randrange(7))]
        assert ours.decode(ids) == theirs.decode(ids), ids


def test_table_keeps_every_row(spark, pair):
    rows = [(1, "hello world", "x"), (1, "hello world", "x"), (None, None, "y"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, piece_digests(docs, MODEL).collect()), key=repr)

    def expected(doc_id, text):
        ids = [*pair[1].encode(text or ""), 2]
        return (doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(pair[1].decode(ids).encode()).hexdigest())
    assert got == sorted((expected(i, t) for i, t, _ in rows), key=repr)
    assert piece_digests(docs.limit(0), MODEL).count() == 0
