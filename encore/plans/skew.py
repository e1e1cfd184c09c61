"""Joins of facts to a table whose keys are far from equally frequent.

One track is on a tenth of all lines and one customer places a few percent of
all invoices.  Reports that can, roll facts up per key before they join.  Where
every fact has to keep its own row, the rows of frequent keys are dealt out
over several tasks here, and the table's rows for those keys go to each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 1000  # a key with a thousandth of all rows is frequent, so there are at most 1,000
TASKS_PER_KEY = 64


def frequent_keys(rows: DataFrame, key: str) -> list:
    """The values of ``key`` that hold much of ``rows``, in order; NULL is none of them."""
    total = rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return sorted(r[0] for r in counts.where(F.col("n") * FREQUENT_SHARE >= max(total, FREQUENT_SHARE * TASKS_PER_KEY)).collect())


def _spread(key: str, frequent: list) -> Column:
    return F.col(key).isNull() | F.col(key).isin(frequent) if frequent else F.col(key).isNull()


def part_of(key: str, by: str, frequent: list) -> Column:
    """To which part of its key a row belongs: ``frequent`` and NULL keys are dealt out by the column ``by``, others have only part 0."""
    return F.when(_spread(key, frequent), F.pmod(F.xxhash64(by), F.lit(TASKS_PER_KEY))).otherwise(F.lit(0)).cast("int")


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """``rows`` joined to ``table`` on ``key``, with frequent and NULL keys dealt out by the column ``by``.

    ``counted`` may name a cheaper table to count the keys in, such as the raw
    table that ``rows`` come from.  ``how`` is inner, left or left_semi.
    """
    frequent = frequent_keys(rows if counted is None else counted, key)
    parts = F.when(_spread(key, frequent), F.sequence(F.lit(0), F.lit(TASKS_PER_KEY - 1))).otherwise(F.array(F.lit(0)))
    dealt = table.where(F.col(key).isNotNull()).withColumn("_part", F.explode(parts))
    return rows.withColumn("_part", part_of(key, by, frequent)).join(dealt, [key, "_part"], how).drop("_part")
