"""Licence detections against a plain search.  The notices are made up for the test."""

from __future__ import annotations

import random
import re

from encore.llm.jobs import license_digest
from encore.llm.licenses import find_licenses, license_rules

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_columns_equal_plain_search(spark):
    rng = random.Random(8)
    parts = ["cc", "by", "CC BY", "all", "rights", "Reserved", "general public", "license", "é", "-", ". ", "\n", "version 3", "x_y", "K"]
    texts = [None, "", "cc-by", "CC BY cc by", "ccby", "all rights\nreserved."] + [" ".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by", "x", 1)], "doc_id long, text string, words string, row int")
    got = {r[0]: tuple(r[1:6]) for r in license_digest(docs).collect()}
    assert got == {**{i: plain(t) for i, t in enumerate(texts)}, None: plain("cc by")}


def test_longer_notices_hide_what_lies_inside(spark):
    texts = [
        "x Licensed under the GNU General Public License, version 2.1 or later. y",
        "Licensed under CC BY-NC 4.0.",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0",
    ]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(d.label, d.start, d.inner) for d in r.detections] for r in found] == [
        [("gpl-2", 1, False), ("gpl", 5, True)],
        [("cc-by-nc-4.0", 0, False), ("cc-by", 2, True)],
        [("mit", 0, False), ("apache-2.0", 5, False)],
    ]


def test_spdx_names_without_versions(spark):
    names = {"MIT": "mit", "ISC": "isc", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "0BSD": "bsd", "Zlib": "zlib", "Unlicense": "unlicense", "WTFPL": "wtfpl", "CC0-1.0": "cc0"}
    docs = spark.createDataFrame([(name, f"// SPDX-License-Identifier: {name}\nint x;") for name in names], "doc_id string, text string")
    got = find_licenses(docs).collect()
    assert {r.doc_id: [(d.label, d.start, d.weight) for d in r.detections] for r in got} == {name: [(label, 0, 1.0)] for name, label in names.items()}


def test_usual_headers_and_licence_texts(spark):
    header = "it under the terms of the GNU{} General Public License as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version."
    texts = {
        "gpl-3": header.format("", 3), "lgpl-2.1": header.format(" Lesser", 2.1), "agpl-3": header.format(" Affero", 3),
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    }
    got = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: [d.label for d in r.detections if not d.inner] for r in got} == {label: [label] for label in texts}


def test_very_long_and_repeated_rows(spark):
    long = "word " * 200_000 + "licensed under CC BY 4.0" + " word" * 200_000
    rows = find_licenses(spark.createDataFrame([(1, long), (2, "cc by"), (2, "cc by")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, [(d.label, d.start) for d in r.detections]) for r in rows] == [(400_006, [("cc-by-4.0", 200_000), ("cc-by", 200_002)]), *[(2, [("cc-by", 0)])] * 2]


def test_rules_and_empty_table(spark):
    assert len(license_rules()) > 200
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
