"""Dropping of common lines against a plain count.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from encore.llm.common_lines import drop_common_lines

BLANKS = " \t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def brute(texts, least, shortest=1):
    split = [(t or "").split("\n") for t in texts]
    documents = Counter(k for lines in split for k in {key(x) for x in lines})
    common = {k for k, n in documents.items() if n >= least and len(k) >= shortest}
    return [("\n".join(x for x in lines if key(x) not in common), len(lines), sum(key(x) in common for x in lines)) for lines in split]


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    pool = ["Read more", "  read MORE\t", "ÉTÉ", "été", " read more", "", "  ", "K", "K", "a" * 3000] + [f"line {i}" for i in range(60)]
    texts = [None, "", "\n", "\n\n", "read more", "read more\nread more\n"]
    texts += ["\n".join(rng.choices(pool, k=rng.choice([1, 3, 12]))) for _ in range(150)]
    texts += ["\n".join(rng.choices(pool, k=20_000))]
    texts += ["seen in\ntwo rows"] * 2
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, `k1` string")
    for least, shortest in ((10, 1), (2, 1), (10, 5), (1, 1)):
        got = drop_common_lines(docs, min_documents=least, min_chars=shortest).orderBy("doc_id").collect()
        assert [(r.text, r.n_lines, r.n_dropped) for r in got] == brute(texts, least, shortest)
    assert got[0].asDict().keys() == {"doc_id", "text", "place", "k1", "n_lines", "n_dropped"}


def test_repeated_rows_and_null_ids_each_count(spark):
    rows = [(None, "Same\na")] * 2 + [(1, "same\nb")] * 2 + [(2, "c\nSAME")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r.text for r in drop_common_lines(docs, min_documents=5).collect())
    assert got == ["a", "a", "b", "b", "c"]
    assert drop_common_lines(docs, min_documents=6).where("n_dropped > 0").count() == 0


def test_columns_of_the_same_name_are_replaced(spark):
    docs = spark.createDataFrame([("old", 1, "one\ntwo")], "n_lines string, doc_id long, text string")
    assert drop_common_lines(docs).first().asDict() == {"n_lines": 2, "doc_id": 1, "text": "one\ntwo", "n_dropped": 0}


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
