"""Near-copy groups against a comparison of all pairs.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from encore.llm.near_copies import drop_near_copies, near_copy_groups


def brute(rows, width, similarity=0.8):
    """component of each row's place, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and label[i] != label[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (key, _), x in zip(rows, label, strict=True):
        least[x] = min(key, least.get(x, key))
    return sorted((key, len(s), least[x], key == least[x]) for (key, _), s, x in zip(rows, sets, label, strict=True))


def edited(rng, words, rate):
    return [w if rng.random() > rate else f"new{rng.random()}" for w in words]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_all_pairs(spark, width):
    rng = random.Random(width)
    vocabulary = [f"Word{i}é" for i in range(900)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", "  \n ", "one", "One", "two words", "  b", "x " * 5000]
    for size in (3, 12, 40, 60, 300, 2500):
        base = rng.choices(vocabulary, k=size)
        texts += [" ".join(edited(rng, base, rng.random() * 0.06)) for _ in range(25)]
        texts += [" ".join(base)] * 3 + [" ".join(base[: int(size * 0.82)])]
    # A chain: each is a near copy of the one before it, not of the first.
    chain = rng.choices(vocabulary, k=400)
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = chain[25:] + rng.choices(vocabulary, k=25)
    # Unlike texts around one common passage.
    texts += [" ".join([*passage, *rng.choices(vocabulary, k=rng.choice([5, 80]))]) for _ in range(150)]
    rng.shuffle(texts)
    rows = [(i * 7 + 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, node int")
    assert sorted(map(tuple, near_copy_groups(docs, width=width).collect())) == brute(rows, width)


def test_large_family_is_met_in_blocks(spark, monkeypatch):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(edited(rng, base, rng.random() * 0.05))) for i in range(1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(docs, width=4).collect())) == brute(rows, 4)


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "alone"), (None, None)]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (None, 1, None, True), (None, 0, None, True)]))


def test_one_row_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", 1), (4, "A b c d e f", 2), (4, "A b c d e f", 2), (None, "a b c d e f", 3), (6, None, 4), (7, "other words here", 5)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, n_shingles int"))
    assert sorted(r.n_shingles for r in kept.collect()) == [2, 3, 4, 5]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
