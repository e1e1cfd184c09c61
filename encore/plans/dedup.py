"""Deduplication of the sales load logs.

Both fact tables are delivered as logs:

* ``invoice`` may hold an invoice several times - identical repeats and later
  corrections.  The current version is the row with the greatest
  ``loaded_at``; rows equal in (invoice_id, loaded_at) are identical, so any
  of them will do.
* ``invoice_line`` may deliver a line twice; rows equal in invoice_line_id
  are identical.

Both results come out hash-partitioned on ``invoice_id``.  Almost every
report joins lines to their invoice next, and with both sides already
clustered on the join key the sort-merge join adds no further exchange.
No invoice holds more than a few dozen rows, so the invoice_id shuffle cannot
be skewed by a hot key.

Over how many tasks they are partitioned follows the number of lines.  Left to
adaptive execution it would follow the compressed size of the shuffled rows, and
ids compress so well that one task would hold millions of them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LINES_PER_TASK = 500_000


def sales_tasks(invoice_line: DataFrame) -> int:
    """How many tasks share ``invoice_line``, and the invoices it is joined to; for a stored table only its footers are read."""
    return max(invoice_line.sparkSession.sparkContext.defaultParallelism, ceil(invoice_line.count() / LINES_PER_TASK))


def by_invoice(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` clustered on invoice_id, over ``tasks`` tasks or as many as Spark picks."""
    return rows.repartition(tasks, "invoice_id") if tasks else rows.repartition("invoice_id")


def current_invoices(invoice: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per invoice_id: the version with the greatest loaded_at.

    A ``row_number`` over invoice_id keeps whole rows, so only the columns a
    report reads travel through the shuffle (column pruning reaches the scan).
    Without ``tasks`` Spark plans it as a group limit of 1 that already drops
    repeats before the exchange.
    """
    latest_first = Window.partitionBy("invoice_id").orderBy(F.col("loaded_at").desc())
    return (
        (by_invoice(invoice, tasks) if tasks else invoice)
        .withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def unique_lines(invoice_line: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each delivered invoice_line_id once, clustered by invoice_id.

    Copies of a line are identical, so any copy's values will do.  Grouping by
    the ids alone leaves the other columns free to be pruned: a report that
    counts lines reads and shuffles no prices.  Clustering on invoice_id first
    lets the grouping run inside each partition without a second exchange.
    """
    keys = ["invoice_id", "invoice_line_id"]
    values = [F.first(c).alias(c) for c in invoice_line.columns if c not in keys]
    return by_invoice(invoice_line, tasks).groupBy(*keys).agg(*values).select(*invoice_line.columns)


# Reference SQL (DuckDB) for the two deduplicated views, used as CTEs by the
# reference queries that state each report's result.
CURRENT_INVOICES_SQL = """cur AS (
    SELECT * EXCLUDE (_v) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS _v
        FROM invoice) WHERE _v = 1)"""

UNIQUE_LINES_SQL = """lines AS (SELECT DISTINCT * FROM invoice_line)"""
