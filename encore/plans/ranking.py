"""Ranks over a whole result without funnelling it through one task.

``rank().over(Window.orderBy(...))`` with no partition key makes Spark move
every row into a single partition.  Reports rank after aggregating, but a
catalogue-sized result can still be billions of rows, so these helpers rank
in parallel:

1. range-partition the rows (or their distinct values) into buckets whose
   order follows the ranking order; equal values always share a bucket,
2. count rows per bucket - at most one small row per bucket,
3. turn the counts into offsets with a window over that tiny table and
   broadcast them (their size is bounded by the bucket count),
4. rank inside each bucket and add the bucket's offset.

Per-group top-n (``rank() <= n`` over a partitioned window) is left to Spark,
which plans it as a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import work_dir

_BUCKET = "_rank_bucket"


def _bucket_count(spark: SparkSession, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort(col: str, descending: bool) -> Column:
    # Larger values rank first; a NULL value ranks after every number.
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def _bucketed(df: DataFrame, sort: list[Column], buckets: int) -> DataFrame:
    # The bounds of the buckets come from a sample, so a second exchange would
    # cut elsewhere.  The checkpoint fixes one set of buckets for all uses.
    work_dir(df.sparkSession)
    return df.repartitionByRange(buckets, *sort).withColumn(_BUCKET, F.spark_partition_id()).checkpoint()


def _offsets(bucketed: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per bucket, the sum of each measure over all earlier buckets."""
    sizes = bucketed.groupBy(_BUCKET).agg(*[m.alias(name) for name, m in measures.items()])
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _BUCKET,
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in measures],
    )


def global_row_number(
    df: DataFrame, sort: list[Column], name: str, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, 3... in the order of ``sort``.

    ``sort`` must order the rows totally (add tie-breakers), otherwise the
    numbering of tied rows is arbitrary.
    """
    spark = df.sparkSession
    b = _bucketed(df, sort, _bucket_count(spark, buckets))
    offsets = _offsets(b, {"rows": F.count(F.lit(1))})
    within = Window.partitionBy(_BUCKET).orderBy(*sort)
    return (
        b.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, (F.row_number().over(within) + F.col("_before_rows")).cast("bigint"))
        .drop(_BUCKET, "_before_rows")
    )


def value_ranks(
    df: DataFrame,
    value: str,
    name: str,
    dense: bool = False,
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """(``_value``, ``name``): the rank of every distinct ``value`` of ``df``.

    ``dense=False`` gives ``1 + rows with a better value`` (gaps after ties);
    ``dense=True`` gives ``1 + distinct better values``; NULL ranks last.
    The ranking runs over the distinct values with their row counts, so a
    value shared by many rows is one row here and cannot overload a bucket,
    and ``df`` is read once.
    """
    spark = df.sparkSession
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    sort = [_sort(value, descending)]
    b = _bucketed(values, sort, _bucket_count(spark, buckets))
    offsets = _offsets(b, {"rows": F.sum("_rows"), "values": F.count(F.lit(1))})
    within = Window.partitionBy(_BUCKET).orderBy(*sort)
    earlier_in_bucket = within.rowsBetween(Window.unboundedPreceding, -1)
    if dense:
        rank = F.row_number().over(within) + F.col("_before_values")
    else:
        rank = F.coalesce(F.sum("_rows").over(earlier_in_bucket), F.lit(0)) + F.col("_before_rows") + 1
    return b.join(F.broadcast(offsets), _BUCKET).select(
        F.col(value).alias("_value"), rank.cast("bigint").alias(name)
    )


def value_sums(df: DataFrame, value: str, amount: str, name: str, buckets: int | None = None) -> DataFrame:
    """(``_value``, ``name``): for every distinct ``value`` of ``df``, the sum of ``amount`` over rows with a greater one.

    A prefix scan: sums inside each range of values, on top of the sums of all ranges before it.
    """
    values = df.groupBy(value).agg(F.sum(amount).alias("_amount"))
    sort = [_sort(value, descending=True)]
    b = _bucketed(values, sort, _bucket_count(df.sparkSession, buckets))
    offsets = _offsets(b, {"amount": F.sum("_amount")})
    greater = Window.partitionBy(_BUCKET).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_amount").over(greater), F.lit(0)) + F.col("_before_amount")
    return b.join(F.broadcast(offsets), _BUCKET).select(F.col(value).alias("_value"), total.alias(name))


def global_rank(
    df: DataFrame,
    value: str,
    name: str,
    dense: bool = False,
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = the rank of ``value`` over all rows of ``df`` (see :func:`value_ranks`).

    The rows are stored first, as both the ranks and the result are made from them.
    """
    work_dir(df.sparkSession)
    df = df.checkpoint()
    ranked = value_ranks(df, value, name, dense=dense, descending=descending, buckets=buckets)
    return df.join(ranked, df[value].eqNullSafe(ranked["_value"])).drop("_value")


def grouped_dense_rank(df: DataFrame, group: str, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of distinct greater values in the row's ``group``; NULL ranks last.

    For few groups of many rows, where a window per group would keep all but a
    few tasks idle.  Ranges of (group, value) may split a group or hold several;
    each range counts on from the earlier ones of its group.
    """
    work_dir(df.sparkSession)
    df = df.checkpoint()
    values = df.select(F.col(group).alias("_group"), F.col(value).alias("_value")).distinct()
    sort = [F.col("_group").asc_nulls_last(), _sort("_value", descending=True)]
    b = _bucketed(values, sort, _bucket_count(df.sparkSession, buckets))
    earlier = Window.partitionBy("_group").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = b.groupBy("_group", _BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(F.col("_group").alias("_of"), F.col(_BUCKET).alias("_in"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(_BUCKET, "_group").orderBy(sort[1]))
    same_part = (F.col(_BUCKET) == F.col("_in")) & F.col("_group").eqNullSafe(F.col("_of"))
    ranked = b.withColumn("_within", within).join(offsets, same_part).select("_group", "_value", (F.col("_within") + F.col("_before")).cast("bigint").alias(name))
    return df.join(ranked, df[group].eqNullSafe(ranked["_group"]) & df[value].eqNullSafe(ranked["_value"])).drop("_group", "_value")
