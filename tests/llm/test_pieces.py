"""Piece encoding against an exhaustive search, and as an exact round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm.pieces import MARKER, PieceModel, decode_pieces, encode_pieces, load_pieces

BYTES = [f"<0x{b:02X}>" for b in range(256)]
VOCABULARY = {"a": -3.0, "b": -3.5, "ab": -4.0, "aba": -7.1, MARKER: -2.0, MARKER + "a": -4.5, "ba": -5.0, "é": -6.0, MARKER * 2: -3.0, "bab": -6.3}
ODD = ["", None, " ", "  a  b ", "a\nb\n\n", "\n", MARKER + "a", "日本 é\U0001f600", "ab" * 20_000, "tab\tnul\x00 end", "<0x41><s></s>"]


def best_score(text: str, model: PieceModel) -> float:
    """The greatest sum over all segmentations, by trying every piece at every character."""
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        alone = VOCABULARY.get(text[i].replace(" ", MARKER) if text[i] != MARKER else "", model.unknown)
        best[i + 1] = max(best[i + 1], best[i] + alone)
        for piece, score in VOCABULARY.items():
            if text.startswith(piece.replace(MARKER, " "), i):
                best[i + len(piece)] = max(best[i + len(piece)], best[i] + score)
    return best[-1]


@pytest.mark.parametrize("more", [{}, {"b" + MARKER + "a": -3.0}])
def test_best_segmentation(more, monkeypatch):
    for piece, score in more.items():
        monkeypatch.setitem(VOCABULARY, piece, score)
    model = PieceModel([*BYTES, *VOCABULARY], [*[-1.0] * 256, *VOCABULARY.values()])
    rng = random.Random(3)
    texts = ["".join(rng.choices("aabb  éx\n", k=rng.randint(1, 15))) for _ in range(500)]
    ids, counts = model.encode([t.encode() for t in texts])
    assert [t.decode() for t in model.decode(ids, counts)] == texts
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        unknown = sum(c not in "abé " for c in text)
        score = sum(model.scores[i] for i in own if i >= 256) + unknown * model.unknown
        assert score == pytest.approx(best_score(" " + text, model))


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(None, "twice", 1)] * 2, "doc_id long, text string, pieces int")
    encoded = encode_pieces(docs)
    assert sorted((r.doc_id or -1, r.text) for r in decode_pieces(encoded).collect()) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())


def test_corpus_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    back = decode_pieces(encode_pieces(docs))
    assert docs.exceptAll(back).count() == 0


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_default_vocabulary_has_frequent_words_whole():
    model = load_pieces()
    assert model.encode([b"the"])[1].tolist() == [1]
