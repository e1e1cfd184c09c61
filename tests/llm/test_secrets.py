"""Secret scan against plain regular expressions.  All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from encore.llm.jobs import secret_scan
from encore.llm.secrets import SECRET_RULES, find_secrets, redact_secrets, secret_spans

TEXTS = [
    "password: hunter2secret, ok",
    'API_KEY = "abcDEF123/+" und Schlüssel token=ab token=abcdefg',
    "AKIA" + "Q7" * 8 + " é " + "0a" * 12 + " " + "f" * 23,
    "password: token: abcdef123",
    "-----BEGIN RSA PRIVATE KEY-----",
    None,
    "",
    "x" * 50_000 + " secret=" + "z" * 30_000,
]


def plain(text):
    found = []
    for rank, r in enumerate(SECRET_RULES):
        for m in re.finditer(r.span, text or "", re.ASCII | (re.IGNORECASE if r.any_case else 0)):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), rank, r.kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_spans_equal_plain_expressions(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect())
    assert got == sorted((i, plain(t)) for i, t, _ in rows)


def test_random_texts_equal_plain_expressions():
    rng = random.Random(5)
    parts = ["token", "=", ":", " ", "'", "abc123", "AKIA", "A1B2C3D4", "0f0f0f0f", "é", "\n", "password", "api_key", "ghp_", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]
    got = secret_spans([t.encode() for t in texts])
    for i, t in enumerate(texts):
        want = [(len(t[:a].encode()), k, len(t[:b].encode())) for k, a, b in plain(t)]
        assert [(a, SECRET_RULES[k].kind, b) for a, k, b in got.get(i, [])] == want


def test_one_rule_alone_finds_what_all_find():
    text = b"x ghp_" + b"Ab1" * 14 + b" AKIA" + b"Q7" * 8 + b" and xoxb-" + b"12-ab" * 4 + b" end"
    everything = secret_spans([text])[0]
    assert len(everything) == 3
    for rank, rule in enumerate(SECRET_RULES):
        alone = secret_spans([text], (rule,)).get(0, [])
        assert [(a, b) for a, _, b in alone] == [(a, b) for a, k, b in everything if k == rank]


def test_long_runs_without_a_break():
    rng = random.Random(3)
    noise = "".join(rng.choices("ABCDEFabcdef0123456789xyzQ", k=1_000_000))
    texts = [noise, "token=" + noise[:300_000], noise[:5000] + "0a" * 40_000 + "AKIA" + "Q7" * 9, "f" * 100_001]
    began = time.process_time()
    got = secret_spans([t.encode() for t in texts])
    assert time.process_time() - began < 5
    for i, t in enumerate(texts):
        assert [(SECRET_RULES[k].kind, a, b) for a, k, b in got.get(i, [])] == plain(t)


def test_redaction_leaves_no_secret(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] == "[assign], ok"
    assert clean[5] is None and clean[6] == ""
    assert not any(r.spans for r in find_secrets(redact_secrets(docs)).collect())


def test_scan_of_a_folder_lists_base_kinds_apart(spark, data_dir):
    docs = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    listed = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    for r in secret_scan(spark, f"{data_dir}/sf0.001").collect():
        base = [s for s in docs[r.doc_id] if s[0] in ("assign", "access", "hex")]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest() and r.spans == listed(docs[r.doc_id])


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
