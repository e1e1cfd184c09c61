"""Global ranks over more rows than a range exchange samples per partition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from encore.plans.ranking import global_row_number, grouped_dense_rank, value_ranks, value_sums

ROWS = 400_000


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_gapless_with_and_without_exchange_reuse(spark, reuse):
    rows = spark.range(ROWS).select(F.xxhash64("id").alias("value"), F.col("id").alias("extra"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        numbered = global_row_number(rows, [F.col("value").desc()], "n").agg(F.count_distinct("n"), F.max("n")).first()
        ranked = value_ranks(rows, "value", "n").agg(F.count_distinct("n"), F.max("n")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(numbered) == tuple(ranked) == (ROWS, ROWS)


def test_grouped_ranks_and_sums_equal_a_count(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.choice([None, *range(40)])) for i in range(600)]
    df = spark.createDataFrame(rows, "i int, g string, v int")
    for i, g, v, rank in grouped_dense_rank(df, "g", "v", "rank", buckets=7).collect():
        greater = {w for _, h, w in rows if h == g and w is not None and (v is None or w > v)}
        assert rank == len(greater) + 1, (i, g, v)
    for v, total in value_sums(df.where("v IS NOT NULL"), "v", "i", "total", buckets=7).collect():
        assert total == sum(i for i, _, w in rows if w is not None and w > v)
