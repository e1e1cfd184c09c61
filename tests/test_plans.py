"""What the reports read and where they roll up, seen in their plans."""

import re

import pytest

from encore.operators import  customers, products
from encore.plans import dedup
from encore.sources import load_store


@pytest.fixture
def store(spark, data_dir):
    """The store with broadcasts off, as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield load_store(spark, f"{data_dir}/sf0.001")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df, executed=False) -> str:
    if executed:
        df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _line_columns(plan: str) -> list[set[str]]:
    """The columns of each scan of invoice_line."""
    schemas = re.findall(r"FileScan parquet.*?invoice_line\.parquet.*?ReadSchema: struct<(.*?)>", plan)
    return [{c.split(":")[0] for c in schema.split(",")} for schema in schemas]


@pytest.mark.parametrize("report", [products.genre_artist_share, products.genre_share])
def test_sales_tables_are_read_once(report, store):
    plan = _plan(report(store), executed=True)
    assert len(re.findall(r"FileScan parquet.*?/invoice\.parquet", plan)) == 1
    assert len(_line_columns(plan)) <= 1


@pytest.mark.parametrize("report", [customers.multi_genre_customers])
def test_no_task_tells_too_many_purchases_apart(report, store, monkeypatch):
    monkeypatch.setattr(dedup, "LINES_PER_TASK", 100)
    plan = _plan(report(store), executed=True)
    assert re.findall(r"hashpartitioning\(customer_id#\d+L?, track_id#\d+L?, (\d+)\)", plan) == [str(store.tasks)]


@pytest.mark.parametrize("report", [products.track_sales_rank, products.genre_artist_share_ranked])
def test_ranked_reports_run_once(report, store):
    """The ranks and the result both come from stored rows, not from the sales tables."""
    plan = _plan(report(store), executed=True)
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan
    assert not re.search(r"hashpartitioning\(genre#\d+, \d+\)", plan)


def test_both_sums_abroad_come_from_stored_tracks(store):
    plan = _plan(products.genre_artist_share_abroad(store), executed=True)
    assert "Scan ExistingRDD" in plan and not re.search(r"FileScan parquet.*?/invoice(_line)?\.parquet", plan)
