"""The nightly refresh: load, clean and deduplicate once, then write every report.

1. The raw tables are read with their declared schemas and the quality
   audits run on them as delivered.
2. Missing staff, customer and composer values get the store defaults,
   invoices are reduced to their current version and lines to one row per
   line; these cleaned tables are committed as one snapshot.  Every report
   then reads that snapshot (``Store(clean=True)``), so the deduplication
   shuffles run once and each report's plan starts from a plain scan.
3. Each report is written as a table of a second snapshot, committed in
   one step: readers see either the previous refresh or this one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.models import churn as churn_model
from encore.models import recommend, revenue, segments, value
from encore.operators import assortment, charts, churn, completeness, cross_sell, cube, customers, estimates, facts, geography, hierarchy, history, identity
from encore.operators import markets, merging, offers, places, products, profile, quality, risk
from encore.operators.loads import CLEANING_RULES
from encore.session import work_dir
from encore.sources.snapshots import SnapshotStore
from encore.sources.tables import STORE_TABLES, Store, load_store

Report = Callable[[Store, dt.date | None], DataFrame]

# Audits of the tables as delivered.
RAW_AUDITS: dict[str, Callable[[Store], DataFrame]] = {
    "employee_null_audit": quality.employee_null_audit,
    "customer_null_audit": quality.customer_null_audit,
    "track_null_audit": quality.track_null_audit,
    "repeated_key_audit": quality.repeated_key_audit,
    "orphan_reference_audit": quality.orphan_reference_audit,
    "invoice_total_reconciliation": quality.invoice_total_reconciliation,
    "customer_shared_email": quality.customer_shared_email,
    "customer_identity_resolution": identity.customer_identity_resolution,
    "invoice_version_history": history.invoice_version_history,
    "store_table_profile": profile.store_table_profile,
    "revenue_completeness": completeness.revenue_completeness,
    "place_name_cleaning": places.place_spellings,
    "customer_merge_run": merging.merged_customers,
}

# Reports over the cleaned, deduplicated tables up to the date, which also feeds recency.
# The learned ones take many steps, one after another, and start first so that the others run beside them.
REPORTS: dict[str, Report] = {
    "lifetime_value_forecast": lambda s, d: value.lifetime_value_forecast(s),
    "track_recommendations": lambda s, d: recommend.track_recommendations(s),
    "customer_segment_clusters": lambda s, d: segments.customer_segment_clusters(s),
    "churn_prediction": lambda s, d: churn_model.churn_prediction(s),
    "customer_geography": lambda s, d: geography.customer_geography(s),
    "revenue_by_geography": lambda s, d: geography.revenue_by_geography(s),
    "top_customers_by_country": lambda s, d: geography.top_customers_by_country(s),
    "country_purchase_profile": lambda s, d: geography.country_purchase_profile(s),
    "tracks_per_customer_by_country": lambda s, d: geography.tracks_per_customer_by_country(s),
    "billing_abroad_share": lambda s, d: geography.billing_abroad_share(s),
    "monthly_revenue_trend": lambda s, d: geography.monthly_revenue_trend(s),
    "revenue_by_country_year": lambda s, d: geography.revenue_by_country_year(s),
    "track_sales_rank": lambda s, d: products.track_sales_rank(s),
    "genre_sales_rank": lambda s, d: products.genre_sales_rank(s),
    "genre_artist_share": lambda s, d: products.genre_artist_share(s),
    "genre_artist_share_ranked": lambda s, d: products.genre_artist_share_ranked(s),
    "genre_share": lambda s, d: products.genre_share(s),
    "genre_artist_share_abroad": lambda s, d: products.genre_artist_share_abroad(s),
    "album_recommendations": lambda s, d: products.album_recommendations(s),
    "top_album_recommendations": lambda s, d: products.top_album_recommendations(s),
    "allocated_track_sales": lambda s, d: products.allocated_track_sales(s),
    "artist_revenue_allocated": lambda s, d: products.artist_revenue_allocated(s),
    "genre_revenue_allocated": lambda s, d: products.genre_revenue_allocated(s),
    "unsold_tracks": lambda s, d: products.unsold_tracks(s),
    "media_type_sales": lambda s, d: products.media_type_sales(s),
    "co_purchase_pairs": lambda s, d: products.co_purchase_pairs(s),
    "top_artists_by_country": lambda s, d: products.top_artists_by_country(s),
    "genre_revenue_by_year": lambda s, d: products.genre_revenue_by_year(s),
    "customer_sales_totals": lambda s, d: customers.customer_sales_totals(s),
    "yearly_purchase_frequency": lambda s, d: customers.yearly_purchase_frequency(s),
    "average_order_value": lambda s, d: customers.average_order_value(s),
    "multi_genre_customers": lambda s, d: customers.multi_genre_customers(s),
    "customer_tenure_segments": lambda s, d: customers.customer_tenure_segments(s),
    "segment_comparison": lambda s, d: customers.segment_comparison(s),
    "customer_affinity": lambda s, d: customers.customer_affinity(s),
    "customer_lifetime_value": lambda s, d: customers.customer_lifetime_value(s, as_of=d),
    "top_track_per_customer": lambda s, d: customers.top_track_per_customer(s),
    "customer_rfm_segments": lambda s, d: customers.customer_rfm_segments(s, as_of=d),
    "support_rep_performance": lambda s, d: customers.support_rep_performance(s),
    "repeat_purchase_rate": lambda s, d: customers.repeat_purchase_rate(s),
    "basket_size_distribution": lambda s, d: customers.basket_size_distribution(s),
    "customer_cohort_retention": lambda s, d: customers.customer_cohort_retention(s),
    "churn_rate": lambda s, d: churn.churn_rate(s),
    "isolated_last_purchase": lambda s, d: churn.isolated_last_purchase(s),
    "regional_churn": lambda s, d: churn.regional_churn(s),
    "churn_risk_ranking": lambda s, d: churn.churn_risk_ranking(s),
    "customer_return_interval": lambda s, d: churn.customer_return_interval(s),
    "inactive_customers": lambda s, d: churn.inactive_customers(s, as_of=d),
    "approx_order_value_quantiles": lambda s, d: estimates.approx_order_value_quantiles(s),
    "approx_top_tracks": lambda s, d: estimates.approx_top_tracks(s),
    "approx_distinct_buyers_per_track": lambda s, d: estimates.approx_distinct_buyers_per_track(s),
    "employee_reporting_chain": lambda s, d: hierarchy.employee_reporting_chain(s),
    "manager_revenue_rollup": lambda s, d: hierarchy.manager_revenue_rollup(s),
    "sales_fact_build": lambda s, d: facts.sales_lines(s),
    "sales_cube": lambda s, d: cube.sales_cube(s),
    "cross_sell_rules": lambda s, d: cross_sell.cross_sell_rules(s),
    "catalogue_abc_classes": lambda s, d: assortment.catalogue_abc_classes(s),
    "weekly_track_charts": lambda s, d: charts.weekly_track_charts(s),
    "album_completion_offers": lambda s, d: offers.album_completion_offers(s),
    "market_taste_overlap": lambda s, d: markets.market_taste_overlap(s),
    "customer_risk_factors": lambda s, d: risk.customer_risk_factors(s),
}


def clean_snapshot(spark: SparkSession, raw: Store, target_root: str) -> Store:
    """Commit the cleaned, deduplicated tables and return a bundle reading them."""
    frames = {}
    for t in STORE_TABLES:
        df = raw.table(t)
        if t in CLEANING_RULES:
            df = quality.fill_nulls(df, CLEANING_RULES[t])
        frames[t] = df
    frames["invoice"] = raw.invoices()
    frames["invoice_line"] = raw.lines()
    store = SnapshotStore(spark, target_root)
    store.commit(frames)
    tables = {t: store.read(t) for t in STORE_TABLES}
    tables["customer"] = tables.pop("store_customer")
    return Store(clean=True, **tables)


def up_to(store: Store, day: dt.date | None) -> Store:
    """The store without invoices dated after ``day``; those without a date stay."""
    if day is None:
        return store
    date = F.col("invoice_date")
    return store.with_tables(invoice=store.invoice.where(date.isNull() | (date.cast("date") <= F.lit(day))))


def known_by(raw: Store, day: dt.date | None) -> Store:
    """The store without invoice rows that arrived after ``day``, so later corrections do not show."""
    if day is None:
        return raw
    return raw.with_tables(invoice=raw.invoice.where(F.col("loaded_at").cast("date") <= F.lit(day)))


def refresh_reports(spark: SparkSession, source_root: str, target_root: str,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Run the whole refresh; returns (report, rows) for every table written.

    Reports for a past ``as_of`` leave out invoices and corrections that came
    later; the audits cover everything delivered.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    raw = load_store(spark, source_root)
    clean = clean_snapshot(spark, known_by(raw, day), f"{target_root}/clean")
    known = up_to(clean, day)
    work_dir(spark)  # named once, before reports run side by side
    frames = {name: partial(report, known, day) for name, report in REPORTS.items()}
    # The forecast needs to know when each invoice arrived.
    frames["revenue_forecast"] = partial(revenue.revenue_forecast, raw, as_of=day and day.replace(day=1))
    frames.update({name: partial(audit, raw) for name, audit in RAW_AUDITS.items()})
    out = SnapshotStore(spark, f"{target_root}/reports")
    _, rows = out.commit_counted(frames)
    counts = [(name, rows[name]) for name in frames]
    return spark.createDataFrame(counts, "report string, rows bigint").withColumn(
        "refreshed_for", F.lit(day).cast("date") if day else F.current_date()
    )
