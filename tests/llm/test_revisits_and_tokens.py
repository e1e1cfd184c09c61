"""Revisits against a plain search, and token counts against a plain split.  All records are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from encore.llm.revisits import canonical_url, resolve_revisits
from encore.llm.token_files import count_tokens

SCHEMA = "record_id long, url string, time timestamp, kind string, digest string, headers map<string,string>, site int"


def test_urls_that_mean_the_same(spark):
    urls = ["http://www.A.example/x?b=2&a=1#top", "https://a.example:443/x?a=1&b=2", "a.example", "http://A.example/#x", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()]
    assert got == ["a.example/x?a=1&b=2"] * 2 + ["a.example/"] * 2 + [None]


def test_revisits_equal_plain_search(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        time = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(600)) if rng.random() > 0.03 else None
        kind = rng.choice(["response", "revisit", "revisit"])
        headers = {"etag": rng.choice(["a", "W/a", "b"]), "server": kind, "date": str(i)} if rng.random() > 0.1 else None
        rows.append((i, rng.choice(["http://x.example/a", "https://www.x.example/a#b", "http://y.example", None]), time, kind, None, headers, 1))
    rows.append(rows[1])
    site = lambda url: url and url.split("//")[1].replace("www.", "").split("#")[0]
    want = []
    for i, url, time, kind, _, headers, _ in rows:
        if kind == "revisit":
            early = [r for r in rows if r[3] == "response" and url and time and r[1] and site(r[1]) == site(url) and r[2] and r[2] < time]
            source = max(early, key=lambda r: (r[2], r[0]), default=None)
            old, new = (source[5] or {}) if source else {}, headers or {}
            same = "etag" not in old or "etag" not in new or old["etag"][-1] == new["etag"][-1]
            merged = old | {k: v for k, v in new.items() if k != "server"}
            want.append((i, source[0], "resolved", merged) if source and same else (i, None, "changed" if source else "unmatched", new))
    got = [(r.record_id, r.source_id, r.status, r.headers) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_equal_plain_split(spark, tmp_path):
    rng, want, files = np.random.default_rng(2), [], []
    for name, content in {"a": rng.integers(0, 5, 1000), "b": np.array([4, 4]), "c": np.array([1, 2]), "d": np.array([], int), "e": np.array([*[1] * 64, 4, 2])}.items():
        content.astype("<u2").tofile(tmp_path / name)
        files.append((str(tmp_path / name), 2 * len(content)))
        start = 0
        for number, end in enumerate([*np.flatnonzero(content == 4), None]):
            stop = len(content) if end is None else int(end)
            if end is not None or stop > start:
                want.append((files[-1][0], number, start, stop - start, end is not None))
            start = stop + 1
    table = spark.createDataFrame([*files, files[0], (None, 10)], "path string, length long")
    for block in (7, 64, 1 << 20):
        assert sorted(map(tuple, count_tokens(table, 4, block=block).collect())) == sorted(want)
    assert count_tokens(table.where("false"), 4).count() == 0
