"""Phrase mining against a plain count of all n-grams.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import phrases
from encore.llm.counting_filter import CountingFilter, added_up, gather, scatter
from encore.llm.phrases import mine_phrases, packed_grams, unpacked_grams


def brute(rows, least, top, percent=80):
    found = []
    texts = defaultdict(list)
    for lang, text in rows:
        texts[lang or "und"].append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for lang, own in texts.items():
        f = Counter()
        for text in own:
            for piece in re.split("[.,;:!?\n-\r]", text):
                words = re.findall("[^ \t]+", piece)
                f.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longer[p] >= percent * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up(rng, n):
    common = ["New", "york", "city", "of", "the", "THE", "ÉTÉ", "été", "\x01", "a\x01", "#1", "a"]
    for _ in range(n):
        words = rng.choices(common + [f"w{rng.randrange(200)}"], k=rng.choice([0, 1, 5, 60]))
        yield "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\v"]) for w in words) + rng.choice(["", "New York city", "one two three four", "q q q q q q"])


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_count(spark, monkeypatch, small):
    if small:  # many slices, filters and ranges
        monkeypatch.setattr(phrases, "SLICE", 300)
        monkeypatch.setattr(phrases, "HELD_GRAMS", 50)
        monkeypatch.setattr(phrases, "RANGE_GRAMS", 500)
        monkeypatch.setattr(phrases, "CHUNK", 7)
    rng = random.Random(2)
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in made_up(rng, 300)]
    rows += [("en", None), ("fr", ""), ("fr", " .. "), ("xx", "only words here"), ("en", " ".join(made_up(rng, 400)))]
    rows += [rows[7]] * 3
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, id long, word string")
    for least, top in ((5, 2000), (2, 20), (30, 2000)):
        got = sorted(map(tuple, mine_phrases(docs, min_count=least, top=top).collect()))
        assert got == brute(rows, least, top)
        assert got


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [(2, 2), (20, 20), (36, 18), (64, 64)])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(1)
    pairs = np.stack([rng.integers(0, 1 << min(b, 63), 5000, dtype=np.uint64) for b in bits])
    left, right = scatter(*pairs, bits)
    assert (np.stack(gather(left, right, bits)) == pairs).all()
    left, right, counts = added_up(left, right)
    assert counts.sum() == 5000
    counts[0] = 70_000
    stored = CountingFilter.build(left, right, counts, *bits)
    for got, put in zip(stored.entries(*bits), (left, right, counts), strict=True):
        assert (got == put).all()


def test_merging_adds_up_equal_entries():
    left, right = np.array([[5, 1, 5, 1], [2, 9, 2, 8]], np.uint64)
    got = added_up(left, right, np.array([10, 20, 30, 40]))
    assert [g.tolist() for g in got] == [[1, 1, 5], [8, 9, 2], [40, 20, 40]]


def test_grams_stop_at_breaks():
    words = np.array([1, 2, 3, 4, 0, 5, 6])
    found = {n: unpacked_grams(*packed_grams(words, n, 4), n, 4).tolist() for n in (2, 3, 4)}
    assert found == {2: [[1, 2], [2, 3], [3, 4], [5, 6]], 3: [[1, 2, 3], [2, 3, 4]], 4: [[1, 2, 3, 4]]}
