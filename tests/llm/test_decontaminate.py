"""Benchmark search against full scoring, and on planted items.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from encore.llm import decontaminate as D

VOCABULARY = [f"{a}{b}" for a in ("ba", "lo", "mi", "tu", "ke", "so") for b in ("r", "ns", "t", "lla", "p", "x", "d", "ff", "g", "zz", "m", "v")] + ["the", "of", "and"] * 8


def prose(rng, n):
    return " ".join(rng.choices(VOCABULARY, k=n)).capitalize() + "."


def test_retrieval_equals_full_scoring():
    rng = random.Random(6)
    index = D.index_items([(i, prose(rng, rng.randint(5, 40))) for i in range(60)])
    texts = [prose(rng, rng.randint(1, 400)).encode() for _ in range(60)]
    words, counts = D.word_hashes(texts, D.BREAKS)
    got = D.retrieve(index, words, counts)
    want, step = {}, index.window // 2
    for k, own in enumerate(np.split(words, np.cumsum(counts)[:-1])):
        for start in range(0, len(own), step):
            near = own[start : start + index.window]
            for i in range(len(index.ids)):
                terms, weights = index.block_terms[i // D.BLOCK], index.block_weights[i // D.BLOCK][i % D.BLOCK]
                if (score := weights[np.isin(index.terms[terms], near)].sum()) >= D.RETRIEVE:
                    want[k, i] = max(score, want.get((k, i), 0))
    assert want and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_planted_items_are_found(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, f"{prose(rng, 20)}\n{prose(rng, 8)}") for i in range(30)] + [(90, None), (91, "  ")]
    rows, want = [(900, None, 1), (901, "", 1), (None, items[0][1], 1)], [(None, 0)]
    for i in range(120):
        text = prose(rng, rng.randint(10, 900)).split(" ")
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text[at:at] = [items[i % 30][1].upper()]
            want.append((i, i % 30))
        rows.append((i, " ".join(text), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    order = lambda pairs: sorted(pairs, key=str)
    scores = []
    for limit in (D.INDEX_BYTES, 1500):
        monkeypatch.setattr(D, "INDEX_BYTES", limit)
        found = D.find_contamination(docs, benchmark).collect()
        assert order((r[0], r[1]) for r in found) == order(want)
        scores.append({(r[0], r[1]): r.score for r in found})
    # Several blocks score like one.
    assert all(abs(scores[1][pair] - score) < 1e-9 for pair, score in scores[0].items())
    clean = D.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(want)


def test_question_without_its_answer_does_not_count(spark):
    question, answer = "which river runs past the old mill in the valley", "it is the small brook behind the northern hill"
    docs = spark.createDataFrame([(1, question), (2, f"{question}? {answer}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, f"{question}\n{answer}")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in D.find_contamination(docs, benchmark).collect()] == [(2, 5)]
    assert D.find_contamination(docs, benchmark.where("false")).count() == 0
    assert D.find_contamination(docs.where("false"), benchmark).count() == 0
