"""How document filters interact: what each removes, in every order of applying them.

A document fails some of the filters.  All that matters is how many documents
of a part of the corpus fail exactly which ones: with five filters, 32 cells.

The survivors of every subset of filters come from one walk over the subsets in
Gray-code order, which switches one filter at a time.  Each cell keeps count of
the active filters that it fails, and the running survivors change where a
count leaves or reaches zero.  A step of any order is then the difference of two
stored states.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
TALLIES = ("n", "good", "toxic")
AUDIT_SCHEMA = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: Column) -> Column:
    """Bit mask of the filters that a text fails by itself.

    A: under 100 words.  B: under 80 % of the words are different.  C: over 10 %
    of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    blanks = " \t\n\x0b\f\r"
    words = F.array_remove(F.split(text, f"[{blanks}]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"))
    by_words = F.transform(F.array(measured), lambda m: F.when(m["words"] < 100, 1).otherwise(0) + F.when(100 * m["different"] < 80 * m["words"], 2).otherwise(0))[0]
    return by_words + F.when(100 * capitals > 10 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, mask, n, good, toxic): documents that fail exactly the filters in ``mask``.

    Filter E fails every copy of a text but those with its smallest ``doc_id``,
    over the whole table.  Copies are counted per kind before they meet, so a
    text with many copies is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"), text_failures(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    known = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["t1", "t2", "part", "mask", "good", "toxic"]
    each = known.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # Nulls are the least in a struct; a row without an id comes after all ids.
    copies = each.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n")).alias("first"))
    copies = copies.withColumn("least", F.expr("min(struct(first.unnamed, first.doc_id)) OVER (PARTITION BY t1, t2)"))
    originals = F.when(F.struct("first.unnamed", "first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("mask"), originals.alias("n")), F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - originals).alias("n")))
    cells = copies.select("part", "good", "toxic", F.inline(split))
    return cells.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(t)).alias(t) for t in TALLIES[1:]])


def walk_subsets(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters; ``cells[mask]`` holds the tallies of one failure mask."""
    masks = np.arange(len(cells))
    failed = np.zeros(len(cells), int)
    states = np.zeros_like(cells)
    survivors, subset = cells.sum(axis=0), 0
    states[0] = survivors
    for turn in range(1, len(cells)):
        switched = turn & -turn
        subset ^= switched
        hit = (masks & switched) > 0
        if subset & switched:
            survivors = survivors - cells[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            survivors = survivors + cells[hit & (failed == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def order_steps(cells: np.ndarray, names: str = FILTERS) -> Iterable[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of every order and step."""
    states = walk_subsets(cells)
    masks = np.arange(len(cells))
    failing = [int(cells[(masks >> k) & 1 == 1, 0].sum()) for k in range(len(names))]
    steps, total = [], [0] * len(names)
    for order in permutations(range(len(names))):
        subset = 0
        for step, k in enumerate(order, 1):
            lost = (states[subset] - states[subset | 1 << k]).tolist()
            subset |= 1 << k
            total[k] += lost[0]
            steps.append((order, step, k, int(states[subset, 0]), lost))
    for order, step, k, kept, (removed, good, toxic) in steps:
        yield "".join(names[i] for i in order), step, kept, removed, failing[k] - removed, int(cells[1 << k, 0]), good, toxic, total[k]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step, with what that step does.

    Per part: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but gone before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` (removed ones so labelled)
    and ``shapley``, what its filter removes summed over all orders.

    A null text is empty, a null part the empty string.  Repeated rows each
    count, and copies under one ``doc_id`` are no copies of each other.  A row
    without an id has no label and comes after all ids.  No rows give no parts.
    Other columns are not looked at.
    """

    def steps(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(FILTERS), len(TALLIES)), np.int64)
        cells[found["mask"]] = found[list(TALLIES)]
        rows = [(key[0], *row) for row in order_steps(cells)]
        assert len(rows) == factorial(len(FILTERS)) * len(FILTERS)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])

    return failure_cells(docs, labels, part).groupBy("part").applyInPandas(steps, AUDIT_SCHEMA)
