import pytest
from pyspark.sql import functions as F

from encore.operators import products as p
from encore.sources import load_store
from oracle import assert_same

CASES = {
    "track_sales_rank": (p.track_sales_rank, p.TRACK_SALES_RANK_SQL),
    "genre_sales_rank": (p.genre_sales_rank, p.GENRE_SALES_RANK_SQL),
    "genre_artist_share": (p.genre_artist_share, p.GENRE_ARTIST_SHARE_SQL),
    "genre_artist_share_ranked": (p.genre_artist_share_ranked, p.GENRE_ARTIST_SHARE_RANKED_SQL),
    "genre_share": (p.genre_share, p.GENRE_SHARE_SQL),
    "genre_artist_share_abroad": (p.genre_artist_share_abroad, p.GENRE_ARTIST_SHARE_ABROAD_SQL),
    "album_recommendations": (p.album_recommendations, p.ALBUM_RECOMMENDATIONS_SQL),
    "top_album_recommendations": (p.top_album_recommendations, p.TOP_ALBUM_RECOMMENDATIONS_SQL),
    "allocated_track_sales": (p.allocated_track_sales, p.ALLOCATED_TRACK_SALES_SQL),
    "artist_revenue_allocated": (p.artist_revenue_allocated, p.ARTIST_REVENUE_ALLOCATED_SQL),
    "genre_revenue_allocated": (p.genre_revenue_allocated, p.GENRE_REVENUE_ALLOCATED_SQL),
    "unsold_tracks": (p.unsold_tracks, p.UNSOLD_TRACKS_SQL),
    "media_type_sales": (p.media_type_sales, p.MEDIA_TYPE_SALES_SQL),
    "co_purchase_pairs": (p.co_purchase_pairs, p.CO_PURCHASE_PAIRS_SQL),
    "top_artists_by_country": (p.top_artists_by_country, p.TOP_ARTISTS_BY_COUNTRY_SQL),
    "genre_revenue_by_year": (p.genre_revenue_by_year, p.GENRE_REVENUE_BY_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_reference_sql(name, dataset, spark, data_dir):
    op, sql = CASES[name]
    root = f"{data_dir}/{dataset}"
    assert_same(op(load_store(spark, root)), root, sql)


@pytest.mark.parametrize("report", [p.artist_revenue_allocated, p.genre_revenue_allocated])
def test_allocated_revenue_reconciles_with_invoice_revenue(report, spark, data_dir):
    """Artist and genre revenue add up to the totals of invoices whose lines carry units."""
    store = load_store(spark, f"{data_dir}/odd")
    groups = report(store).collect()
    lines = store.lines().groupBy("invoice_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("u"))
    invoiced = (
        store.invoices().where(F.col("total").isNotNull())
        .join(lines.where(F.col("u") != 0), "invoice_id")
        .agg(F.sum("total")).first()[0]
    )
    assert abs(sum(r.allocated_revenue for r in groups) - float(invoiced)) < 1e-6 * max(1.0, float(invoiced))
    assert abs(sum(r.revenue_share for r in groups) - 100.0) < 1e-9
    assert sum(1 for r in groups if r[0] is None) <= 1
