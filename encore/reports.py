"""Every report as a job over a store folder: ``job(spark, root) -> DataFrame``.

``root`` holds the nine store tables as ``<root>/<table>.parquet``.  Each
function reads them with their declared schemas and returns the report as a
lazy DataFrame with default parameters; call the operator modules directly
to set parameters or to run several reports over one loaded bundle.

Jobs that write stored tables keep them under the session's shared work
folder (``spark.checkpoint.dir``), in a subfolder per job and input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.operators import assortment, charts, churn, completeness, cross_sell, cube, customers, estimates, facts, geography, hierarchy, history, identity
from encore.operators import loads, markets, merging, offers, places, products, profile, quality, refresh, risk
from encore.models import churn as churn_model
from encore.models import recommend, revenue, segments, value
from encore.plans.changes import stored_invoices
from encore.session import work_dir
from encore.streaming import ingest
from encore.sources.tables import Store, load_store, read_table


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """A stable folder for one job's stored tables over one input root."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/{job}/{tag}"


def over_store(operator: Callable[[Store], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs ``operator`` with its default parameters over the tables in a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return operator(load_store(spark, root))

    job.__doc__ = operator.__doc__
    return job


# geography


customer_geography = over_store(geography.customer_geography)
revenue_by_geography = over_store(geography.revenue_by_geography)
top_customers_by_country = over_store(geography.top_customers_by_country)
country_purchase_profile = over_store(geography.country_purchase_profile)
tracks_per_customer_by_country = over_store(geography.tracks_per_customer_by_country)
billing_abroad_share = over_store(geography.billing_abroad_share)
monthly_revenue_trend = over_store(geography.monthly_revenue_trend)
revenue_by_country_year = over_store(geography.revenue_by_country_year)
market_taste_overlap = over_store(markets.market_taste_overlap)


# products


track_sales_rank = over_store(products.track_sales_rank)
genre_sales_rank = over_store(products.genre_sales_rank)
genre_artist_share = over_store(products.genre_artist_share)
genre_artist_share_ranked = over_store(products.genre_artist_share_ranked)
genre_share = over_store(products.genre_share)
genre_artist_share_abroad = over_store(products.genre_artist_share_abroad)
album_recommendations = over_store(products.album_recommendations)
top_album_recommendations = over_store(products.top_album_recommendations)
allocated_track_sales = over_store(products.allocated_track_sales)
artist_revenue_allocated = over_store(products.artist_revenue_allocated)
genre_revenue_allocated = over_store(products.genre_revenue_allocated)
top_artists_by_country = over_store(products.top_artists_by_country)
genre_revenue_by_year = over_store(products.genre_revenue_by_year)
unsold_tracks = over_store(products.unsold_tracks)
media_type_sales = over_store(products.media_type_sales)
co_purchase_pairs = over_store(products.co_purchase_pairs)
cross_sell_rules = over_store(cross_sell.cross_sell_rules)
catalogue_abc_classes = over_store(assortment.catalogue_abc_classes)
sales_cube = over_store(cube.sales_cube)
weekly_track_charts = over_store(charts.weekly_track_charts)
album_completion_offers = over_store(offers.album_completion_offers)


# customers


customer_sales_totals = over_store(customers.customer_sales_totals)
yearly_purchase_frequency = over_store(customers.yearly_purchase_frequency)
average_order_value = over_store(customers.average_order_value)
multi_genre_customers = over_store(customers.multi_genre_customers)
customer_tenure_segments = over_store(customers.customer_tenure_segments)
segment_comparison = over_store(customers.segment_comparison)
customer_affinity = over_store(customers.customer_affinity)
customer_lifetime_value = over_store(customers.customer_lifetime_value)
top_track_per_customer = over_store(customers.top_track_per_customer)
customer_rfm_segments = over_store(customers.customer_rfm_segments)
support_rep_performance = over_store(customers.support_rep_performance)
repeat_purchase_rate = over_store(customers.repeat_purchase_rate)
basket_size_distribution = over_store(customers.basket_size_distribution)
customer_cohort_retention = over_store(customers.customer_cohort_retention)


# churn


churn_rate = over_store(churn.churn_rate)
isolated_last_purchase = over_store(churn.isolated_last_purchase)
regional_churn = over_store(churn.regional_churn)
customer_return_interval = over_store(churn.customer_return_interval)
churn_risk_ranking = over_store(churn.churn_risk_ranking)
inactive_customers = over_store(churn.inactive_customers)
customer_risk_factors = over_store(risk.customer_risk_factors)


# quality


employee_null_audit = over_store(quality.employee_null_audit)
customer_null_audit = over_store(quality.customer_null_audit)
track_null_audit = over_store(quality.track_null_audit)
employee_fill_nulls = over_store(quality.employee_fill_nulls)
customer_fill_nulls = over_store(quality.customer_fill_nulls)
track_fill_nulls = over_store(quality.track_fill_nulls)
album_add_release_year = over_store(quality.album_add_release_year)
album_listing = over_store(quality.album_listing)
repeated_key_audit = over_store(quality.repeated_key_audit)
orphan_reference_audit = over_store(quality.orphan_reference_audit)
invoice_total_reconciliation = over_store(quality.invoice_total_reconciliation)
customer_shared_email = over_store(quality.customer_shared_email)
customer_identity_resolution = over_store(identity.customer_identity_resolution)
invoice_version_history = over_store(history.invoice_version_history)
revenue_completeness = over_store(completeness.revenue_completeness)
store_table_profile = over_store(profile.store_table_profile)


# loads and maintenance (write stored tables under the work folder)


def raw_load_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw tables, write clean copies and quarantine; the load report."""
    return loads.validate_raw_load(spark, root, job_folder(spark, "raw_load_validate", root))


def invoice_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole invoice log into the stored current-invoice table and read it back."""
    return loads.upsert_invoices(
        spark, read_table(spark, root, "invoice"), job_folder(spark, "invoice_current_upsert", root)
    )


def invoice_line_dedup_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered lines into the stored unique-line table and read it back."""
    return loads.load_lines(
        spark, read_table(spark, root, "invoice_line"), job_folder(spark, "invoice_line_dedup_load", root)
    )


def store_cleaning_run(spark: SparkSession, root: str) -> DataFrame:
    """Fill store defaults, write cleaned snapshots; the per-column fill report."""
    return loads.clean_store(spark, root, job_folder(spark, "store_cleaning_run", root))


def album_release_year_migration(spark: SparkSession, root: str) -> DataFrame:
    """Add ReleaseYear to the stored album table (seeded from the raw album) and list it."""
    return loads.migrate_album_release_year(
        spark, job_folder(spark, "album_release_year_migration", root), initial=read_table(spark, root, "album")
    )


def sales_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored table of sold lines with all their details, and read it back."""
    return facts.build_sales_fact(spark, load_store(spark, root), job_folder(spark, "sales_fact_build", root))


def customer_merge_run(spark: SparkSession, root: str) -> DataFrame:
    """Write one record per person and the invoices that point at it; the merged customers."""
    return merging.merge_customers(spark, load_store(spark, root), job_folder(spark, "customer_merge_run", root))


def place_name_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Write customers and invoices with one spelling per place; the spellings replaced."""
    return places.clean_place_names(spark, load_store(spark, root), job_folder(spark, "place_name_cleaning", root))


# streaming (process every delivery available, then read the stored result)


def _stream_job(spark: SparkSession, root: str, job: str, stream: DataFrame, step, result) -> DataFrame:
    state = job_folder(spark, job, root)
    return result(ingest.run_to_end(stream, state, f"{state}/_checkpoint", step))


def streaming_invoice_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored invoices up to date from the invoice stream; their current versions."""
    stream = ingest.file_stream(spark, root, "invoice", "invoice.parquet")
    return _stream_job(spark, root, "streaming_invoice_ingest", stream, ingest.invoice_ingest_step, stored_invoices)


def streaming_country_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and invoices per billing country, kept from the invoice stream."""
    stream = ingest.file_stream(spark, root, "invoice", "invoice.parquet")
    return _stream_job(spark, root, "streaming_country_daily_revenue", stream, ingest.country_daily_revenue_step,
                       ingest.country_daily_revenue)


def streaming_track_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and lines per track and hour of sale, joining the line and invoice streams."""
    stream = ingest.sales_event_stream(spark, root, "invoice.parquet", "invoice_line.parquet")
    return _stream_job(spark, root, "streaming_track_hourly_sales", stream, ingest.track_hourly_sales_step,
                       ingest.track_hourly_sales)


def streaming_customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase time and invoice count per customer, kept from the invoice stream."""
    stream = ingest.file_stream(spark, root, "invoice", "invoice.parquet")
    return _stream_job(spark, root, "streaming_customer_recency", stream, ingest.customer_recency_step,
                       ingest.customer_recency)


# estimates


approx_distinct_buyers_per_track = over_store(estimates.approx_distinct_buyers_per_track)
approx_order_value_quantiles = over_store(estimates.approx_order_value_quantiles)
approx_top_tracks = over_store(estimates.approx_top_tracks)


# staff hierarchy


employee_reporting_chain = over_store(hierarchy.employee_reporting_chain)
manager_revenue_rollup = over_store(hierarchy.manager_revenue_rollup)


# learned jobs (Spark ML)


churn_prediction = over_store(churn_model.churn_prediction)
lifetime_value_forecast = over_store(value.lifetime_value_forecast)
track_recommendations = over_store(recommend.track_recommendations)
customer_segment_clusters = over_store(segments.customer_segment_clusters)
revenue_forecast = over_store(revenue.revenue_forecast)


# the full refresh


def store_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load, clean and deduplicate once, then write every report as of today."""
    return refresh.refresh_reports(spark, root, job_folder(spark, "store_report_refresh", root))
