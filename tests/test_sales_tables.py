"""The sales cube, the sales table, version history, ABC classes and risk factors against SQL."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from encore.plans.skew import join_spread


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_spread_join_equals_a_plain_join(spark, how):
    rng = random.Random(4)
    rows = spark.createDataFrame([(i, rng.choice([1, 1, 1, 2, 3, None])) for i in range(500)] + [(500, 9)], "i int, k int")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n")], "k int, v string")
    spread, plain = join_spread(rows, table, "k", by="i", how=how), rows.join(table, "k", how)
    assert sorted(map(str, spread.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_frequent_keys_are_dealt_out(spark):
    rows = spark.range(100_000).withColumn("k", F.lit(7))
    table = spark.createDataFrame([(7, "x")], "k int, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = join_spread(rows, table, "k", by="id").select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r[1] for r in tasks) == 100_000 and max(r[1] for r in tasks) < 50_000
