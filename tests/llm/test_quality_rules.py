"""Quality measures against plain Python, and the verdict on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

from pyspark.sql import functions as F

from encore.llm.quality_rules import judge_quality, keep_good, weigh_rules

SPACE = " \t\n\v\f\r"


def plain(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "one", "a b", "a b c", "a a a a a", "x\n\nx\n x\n\v\n", "é ß \x1c<&>"]
    texts += ["".join(rng.choices(["ab", "c", "ß", " ", " ", "\n", "\t", "*", " ", "."], k=rng.randint(1, 300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")], "doc_id long, text string, measures string")
    got = judge_quality(docs).select("doc_id", *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {**{i: plain(t) for i, t in enumerate(texts)}, None: plain("a b")}


def test_verdict_follows_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = judge_quality(docs).where("NOT failed").join(labels, "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("double"))).collect()
    assert dict(map(tuple, right))[1] > 0.98 and dict(map(tuple, right))[0] > 0.9


def test_filter_keeps_rows_whole(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("measures", F.lit(1))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judge_quality(docs).where("kept").collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs).count() == 0 and keep_good(docs).count() == 0


def test_rules_that_drop_at_random_weigh_less():
    rng = random.Random(4)
    rows = Counter()
    for _ in range(5000):
        kind = rng.random()  # two kinds of junk, each noticed by two rules
        tripped = {0, 1} if kind < 0.08 else {1, 2} if kind < 0.16 else set()
        rows[tuple(-1 if k in tripped or k == 3 and rng.random() < 0.1 else 1 for k in range(4))] += 1
    drops = [drop for drop, _, _ in weigh_rules(list(rows.items()), 4).weights]
    assert max(drops[:3]) < 2 * drops[3] < 0


def test_rates_come_from_the_texts():
    rng = random.Random(5)
    rows = Counter()
    for _ in range(20000):
        drops = 0.7 if rng.random() < 0.1 else 0.02
        rows[tuple(-1 if rng.random() < drops else 1 for _ in range(5))] += 1
    weights = weigh_rules(list(rows.items()), 5).weights
    assert all(abs(drop - log(0.02 / 0.7)) < 0.3 and abs(keep - log(0.98 / 0.3)) < 0.15 for drop, _, keep in weights)
