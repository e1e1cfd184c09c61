"""The audit against applying the filters one after the other.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from encore.llm.filter_audit import audit_filters, walk_subsets


def failures(row, rows):
    doc_id, text, _ = row
    text = text or ""
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    failed = set()
    if len(words) < 100:
        failed.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        failed.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
        failed.add("C")
    if re.search("[#$%&*|]", text):
        failed.add("D")
    if any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows):
        failed.add("E")
    return failed


def brute(rows, good, toxic):
    found = []
    failed = [failures(r, rows) for r in rows]
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                redundant = sum(name in f for _, f in docs) - len(gone)
                unique = sum(f == {name} for _, f in docs)
                steps.append((part, "".join(order), step, len(left), len(gone), redundant, unique, sum(i in good for i in gone), sum(i in toxic for i in gone)))
        removed = {n: sum(s[4] for s in steps if s[1][s[2] - 1] == n) for n in "ABCDE"}
        found += [(*s, removed[s[1][s[2] - 1]]) for s in steps]
    return sorted(found)


def test_equals_applying_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", "", "A", "# one", "x " * 200, "  " * 99]
    for _ in range(60):
        words = [rng.choice(["", "", "Q"]) + f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([20, 99, 100, 101, 150]))]
        texts.append(" ".join([*words, *rng.choice([[], [], ["#"], ["SHOUTING" * 40]])]))
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    rows += [(100 + i, rng.choice(texts), rng.choice(["en", "fr"])) for i in range(80)]
    rows += [rows[9], rows[9], (None, texts[10], "en"), (None, "alone", "en"), (None, "alone", "en")]
    rng.shuffle(rows)
    labelled = [(i, int(rng.random() < 0.5), int(rng.random() < 0.3)) for i in range(0, 180, 2)]
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], "doc_id long, text string, lang string, part string, n int")
    labels = spark.createDataFrame([*labelled, labelled[0], (1, None, None)], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, audit_filters(docs, labels).collect()))
    assert got == brute(rows, {i for i, g, _ in labelled if g}, {i for i, _, t in labelled if t})


def test_walk_gives_the_survivors_of_every_subset():
    cells = np.random.default_rng(1).integers(0, 50, (32, 3))
    states = walk_subsets(cells)
    for subset in range(32):
        assert (states[subset] == cells[[m for m in range(32) if not m & subset]].sum(axis=0)).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "a", "en")], docs.schema)
    assert audit_filters(one, labels).count() == 600
