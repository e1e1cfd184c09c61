"""What sells: tracks, albums, artists, genres and media types.

Most measures follow the store's long-standing report definition: a line's
"sales" is the whole total of its invoice, counted once per line.  Those
figures do not reconcile with invoice revenue; :func:`allocated_track_sales`
splits each total over its lines instead.

Plan shape shared by all reports: deduplicated lines join their current
invoice (both clustered on invoice_id), facts are rolled up per track_id -
partial aggregation absorbs the few very popular tracks - and only then meet
the catalogue, which has one row per track.  Ranks over a whole result use
the distributed helpers in :mod:`encore.plans.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import money, percent_half_up
from encore.functions.numeric import sql_percent_half_up
from encore.plans.dedup import CURRENT_INVOICES_SQL, UNIQUE_LINES_SQL, by_invoice
from encore.plans.ranking import global_rank, global_row_number, grouped_dense_rank
from encore.plans.sales import catalogue, lines_with_invoice
from encore.plans.skew import join_spread
from encore.session import work_dir
from encore.sources.tables import Store


def _billed_to(store: Store, country: str) -> DataFrame:
    # The filter sits above the version choice: a correction may move an
    # invoice to or from the country, and only its current row decides.
    return store.invoices().where(F.col("billing_country") == F.lit(country))


def _per_track(lines: DataFrame, quantity: bool = False) -> DataFrame:
    aggs = [F.sum("total").alias("sales")]
    if quantity:
        aggs.append(F.sum("quantity").alias("quantity"))
    return lines.groupBy("track_id").agg(*aggs)


def track_sales_rank(store: Store, country: str = "USA") -> DataFrame:
    """Tracks by sales on invoices billed to ``country``, with a gapped rank.

    Only lines whose track, album, artist and genre all exist count.  Rows
    are (track name, artist name, genre name) as stored, so namesakes merge.
    """
    lines = lines_with_invoice(store, "total", invoices=_billed_to(store, country))
    named = _per_track(lines).join(catalogue(store), "track_id")
    sales = named.groupBy("track_name", "artist_name", "genre_name").agg(
        money(F.sum("sales")).alias("total_sales")
    )
    return global_rank(sales, "total_sales", "sales_rank").orderBy(
        F.col("total_sales").desc_nulls_last(), "track_name", "artist_name", "genre_name"
    )


def genre_sales_rank(store: Store, country: str = "USA") -> DataFrame:
    """Genres by sales on invoices billed to ``country``, ranked without gaps.

    The genre table never grows (one row per genre), so the final rank runs
    over a result bounded by it.
    """
    lines = lines_with_invoice(store, "total", invoices=_billed_to(store, country))
    sales = (
        _per_track(lines)
        .join(catalogue(store, artist=None), "track_id")
        .groupBy(F.col("genre_name").alias("genre"))
        .agg(money(F.sum("sales")).alias("total_sales"))
    )
    by_sales = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return sales.withColumn("genre_rank", F.dense_rank().over(by_sales).cast("bigint")).orderBy("genre_rank")


def _share(numerator: DataFrame, keys: list[str], total: DataFrame) -> DataFrame:
    """genre_sales per key group, with the one-row total and the percentage.

    Rows without ``known`` count in no group.
    """
    grouped = (
        numerator.groupBy(*keys)
        .agg(money(F.sum(F.when(F.col("known"), F.col("sales")))).alias("genre_sales"), F.count(F.when(F.col("known"), 1)).alias("_known"))
        .where(F.col("_known") > 0)
        .drop("_known")
    )
    # total is a global aggregate: exactly one row, so broadcasting it is safe.
    return grouped.crossJoin(F.broadcast(total)).withColumn(
        "percent_sales", percent_half_up("genre_sales", "total_sales", scale=2)
    )


def _with_catalogue(per_track: DataFrame, tracks: DataFrame) -> DataFrame:
    """All sold tracks with their names, where ``known``.

    An inner join would filter the lines below it, and they would be read and
    shuffled once for the shares and once more for the total of all lines.
    """
    return per_track.join(tracks.withColumn("known", F.lit(True)), "track_id", "left")


def _country_total(per_track: DataFrame) -> DataFrame:
    return per_track.agg(money(F.sum("sales")).alias("total_sales"))


def genre_artist_share(store: Store, country: str = "USA", with_rank: bool = False) -> DataFrame:
    """Sales per (genre, artist) on invoices billed to ``country`` as a share of all its line sales.

    The numerator needs the track and its genre; the artist comes through the
    album and is NULL (its own group) when either link is missing.  The
    denominator counts every line of the country's invoices.  ``with_rank``
    adds ``genre_rank``, the artist's dense rank by sales within its genre.
    """
    lines = lines_with_invoice(store, "total", invoices=_billed_to(store, country))
    per_track = _per_track(lines)
    named = _with_catalogue(per_track, catalogue(store, artist="left", genre="inner")).select(
        F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist"), "sales", "known"
    )
    out = _share(named, ["genre", "artist"], _country_total(per_track))
    cols = ["genre", "artist", "genre_sales", "total_sales", "percent_sales"]
    if with_rank:
        out = grouped_dense_rank(out, "genre", "genre_sales", "genre_rank")
        cols.append("genre_rank")
    return out.select(*cols).orderBy(F.col("genre_sales").desc_nulls_last(), "genre", "artist")


def genre_artist_share_ranked(store: Store, country: str = "USA") -> DataFrame:
    """:func:`genre_artist_share` with each artist's dense sales rank inside its genre."""
    return genre_artist_share(store, country, with_rank=True)


def genre_share(store: Store, country: str = "USA") -> DataFrame:
    """Each genre's share of all line sales on invoices billed to ``country``."""
    lines = lines_with_invoice(store, "total", invoices=_billed_to(store, country))
    per_track = _per_track(lines)
    named = _with_catalogue(per_track, catalogue(store, artist=None)).select(
        F.col("genre_name").alias("genre"), "sales", "known"
    )
    return (
        _share(named, ["genre"], _country_total(per_track))
        .select("genre", "genre_sales", "total_sales", "percent_sales")
        .orderBy(F.col("genre_sales").desc_nulls_last(), "genre")
    )


def _customers_where(store: Store, predicate) -> DataFrame:
    """Current invoices whose customer exists and satisfies ``predicate``."""
    who = store.customer.where(predicate).select("customer_id")
    return store.invoices().join(who, "customer_id", "left_semi")


def genre_artist_share_abroad(store: Store, home: str = "USA") -> DataFrame:
    """Sales per (genre, artist) to customers outside ``home``, as a share of sales billed outside it.

    The numerator filters on the customer's country, the denominator on the
    billing country, so the shares need not add up to 100.  A NULL country
    never passes either test.
    """
    from_abroad, billed_abroad = F.col("country") != F.lit(home), F.col("billing_country") != F.lit(home)
    customers = store.customer.select("customer_id", "country")
    # Both sums come from one pass over the lines; stored, they are one row per track.
    work_dir(store.invoice.sparkSession)
    invoices = join_spread(store.invoices(), customers, "customer_id", by="invoice_id", how="left", counted=store.invoice)
    per_track = lines_with_invoice(store, "total", "country", "billing_country", invoices=invoices).groupBy("track_id").agg(
        F.sum(F.when(from_abroad, F.col("total"))).alias("sales"),
        F.count(F.when(from_abroad, 1)).alias("lines"),
        F.sum(F.when(billed_abroad, F.col("total"))).alias("billed"),
    ).checkpoint()
    numerator = _with_catalogue(per_track, catalogue(store)).select(
        F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist"), "sales", (F.col("known") & (F.col("lines") > 0)).alias("known")
    )
    total = per_track.agg(money(F.sum("billed")).alias("total_sales"))
    return (
        _share(numerator, ["genre", "artist"], total)
        .select("genre", "artist", "genre_sales", "total_sales", "percent_sales")
        .orderBy(F.col("genre_sales").desc_nulls_last(), "genre", "artist")
    )


def _recommendation_order() -> list:
    return [
        F.col("total_sales").desc_nulls_last(),
        F.col("album_name").asc_nulls_first(),
        F.col("artist_name").asc_nulls_first(),
        F.col("genre_name").asc_nulls_first(),
    ]


def _album_sales(store: Store, country: str) -> DataFrame:
    buyers = _customers_where(store, F.col("country") == F.lit(country))
    lines = lines_with_invoice(store, "total", invoices=buyers)
    return (
        _per_track(lines, quantity=True)
        .join(catalogue(store), "track_id")
        .groupBy("album_name", "artist_name", "genre_name")
        .agg(
            money(F.sum("sales")).alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )


def album_recommendations(store: Store, country: str = "USA") -> DataFrame:
    """(album, artist, genre) combinations by sales to customers of ``country``.

    ``sales_rank`` numbers all rows 1, 2, 3... by sales, ties broken by the
    names, so the numbering is fully determined.  An album with tracks of two
    genres gives two rows.
    """
    return global_row_number(_album_sales(store, country), _recommendation_order(), "sales_rank").orderBy(
        "sales_rank"
    )


def top_album_recommendations(store: Store, country: str = "USA", n: int = 3) -> DataFrame:
    """The first ``n`` rows of :func:`album_recommendations`.

    A top-n sort (each task keeps its best n, the driver merges them) instead
    of numbering every combination.
    """
    top = _album_sales(store, country).orderBy(*_recommendation_order()).limit(n)
    return top.withColumn(
        "sales_rank", F.row_number().over(Window.orderBy(*_recommendation_order())).cast("bigint")
    )


def _allocated_per_track(store: Store, country: str | None) -> DataFrame:
    """track_id, units and allocated_sales, each invoice total split over its lines by quantity."""
    invoices = store.invoices().where(F.col("total").isNotNull())
    if country is not None:
        invoices = invoices.where(F.col("billing_country") == F.lit(country))
    lines = lines_with_invoice(store, "total", invoices=invoices).withColumn(
        "q", F.coalesce(F.col("quantity"), F.lit(0))
    )
    # Lines are already clustered by invoice_id, so the per-invoice sum is a
    # window without another exchange.
    invoice_units = F.sum("q").over(Window.partitionBy("invoice_id"))
    shares = (
        lines.withColumn("_units", invoice_units)
        .where(F.col("_units") != 0)
        .withColumn("share", F.col("total").cast("double") * F.col("q") / F.col("_units"))
    )
    return shares.groupBy("track_id").agg(
        F.sum("q").cast("bigint").alias("units"), F.sum("share").alias("allocated_sales")
    )


def allocated_track_sales(store: Store, country: str | None = "USA") -> DataFrame:
    """Sales per track with each invoice total split over its lines by quantity.

    Unlike the per-line measure, the allocations of an invoice add up to its
    total.  NULL quantity counts as 0; an invoice whose quantities add up to
    0, or whose total is NULL, allocates nothing.  ``country=None`` takes
    every current invoice.
    """
    per_track = _allocated_per_track(store, country)
    names = store.track.select("track_id", F.col("name").alias("track_name"))
    return per_track.join(names, "track_id", "left").select(
        "track_id", "track_name", "units", "allocated_sales"
    ).orderBy(F.col("allocated_sales").desc())


def _allocated_revenue_by(store: Store, country: str | None, link: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity-split revenue rolled up per track, then per ``keys`` of the catalogue ``link``.

    ``link`` has one row per track_id; tracks it lacks fall in one row with
    NULL keys, so the groups add up to all allocated revenue.
    """
    per_track = _allocated_per_track(store, country)
    grouped = (
        per_track.join(link, "track_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("tracks_sold"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("allocated_sales").alias("allocated_revenue"),
        )
    )
    # A global aggregate is exactly one row, so broadcasting it is safe.
    total = grouped.agg(F.sum("allocated_revenue").alias("_all"))
    return (
        grouped.crossJoin(F.broadcast(total))
        .withColumn("revenue_share", F.when(F.col("_all") != 0, F.col("allocated_revenue") * 100.0 / F.col("_all")))
        .select(*keys, "tracks_sold", "units", "allocated_revenue", "revenue_share")
        .orderBy(F.col("allocated_revenue").desc(), F.col(keys[0]).asc_nulls_last())
    )


def artist_revenue_allocated(store: Store, country: str | None = None) -> DataFrame:
    """Revenue per artist with each invoice total split over its lines by quantity.

    The allocation is the one of :func:`allocated_track_sales`, so the
    artists' revenue adds up to the revenue of the invoices.  Lines whose
    track, album or artist is missing from the catalogue fall in one row with
    NULL artist, so nothing is lost from the sum.  ``revenue_share`` is the
    artist's percentage of all allocated revenue.  Allocations are rolled up
    per track before the catalogue join, so the join sees one row per track.
    """
    link = catalogue(store, artist="inner", genre=None).select("track_id", "artist_id", "artist_name")
    return _allocated_revenue_by(store, country, link, ["artist_id", "artist_name"])


def genre_revenue_allocated(store: Store, country: str | None = None) -> DataFrame:
    """Revenue per genre with each invoice total split over its lines by quantity.

    The genre counterpart of :func:`artist_revenue_allocated`: genres add up
    to the revenue of the invoices, and tracks without a known genre fall in
    one row with NULL genre.
    """
    link = catalogue(store, artist=None, genre="inner").select("track_id", "genre_id", "genre_name")
    return _allocated_revenue_by(store, country, link, ["genre_id", "genre_name"])


def unsold_tracks(store: Store) -> DataFrame:
    """Catalogue tracks that appear on no line of any invoice.

    Every invoice_id in the log has a current version, so "on a current
    invoice" means "on an invoice that exists".  Sold track ids are made
    distinct before the anti-join, which collapses popular tracks early.
    """
    known = store.invoice.select("invoice_id")
    sold = (
        store.invoice_line.select("invoice_id", "track_id")
        .join(known, "invoice_id", "left_semi")
        .select("track_id")
        .distinct()
    )
    return (
        store.track.join(sold, "track_id", "left_anti")
        .select("track_id", "name", "album_id", "genre_id", "unit_price")
        .orderBy("track_id")
    )


def media_type_sales(store: Store) -> DataFrame:
    """Units, line revenue (unit_price x quantity) and distinct tracks per media type.

    A line whose track or media type is missing falls in the NULL group.
    """
    known = store.invoice_ids()
    lines = store.lines().join(known, "invoice_id", "left_semi")
    per_track = lines.groupBy("track_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
    )
    media = store.track.select("track_id", "media_type_id").join(
        store.media_type.select("media_type_id", F.col("name").alias("media_type")), "media_type_id", "left"
    )
    return (
        per_track.join(media, "track_id", "left")
        .groupBy("media_type")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("line_revenue"),
            F.count(F.lit(1)).alias("tracks_sold"),
        )
        .orderBy(F.col("line_revenue").desc())
    )


def co_purchase_pairs(store: Store, min_invoices: int = 2) -> DataFrame:
    """Pairs of different tracks found together in at least ``min_invoices`` invoices.

    A basket is the set of distinct tracks on an invoice, a few dozen at most.
    The self-join pairs tracks within an invoice, with ``track_a < track_b``;
    baskets are clustered by invoice_id for it, never by track, where the most
    popular track would gather a tenth of all lines.
    """
    known = store.invoice_ids()
    baskets = (
        by_invoice(store.invoice_line.select("invoice_id", "track_id"), store.tasks)
        .distinct()
        .join(known, "invoice_id", "left_semi")
    )
    a = baskets.select("invoice_id", F.col("track_id").alias("track_a"))
    b = baskets.select("invoice_id", F.col("track_id").alias("track_b"))
    return (
        a.join(b, "invoice_id")
        .where(F.col("track_a") < F.col("track_b"))
        .groupBy("track_a", "track_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= min_invoices)
        .orderBy(F.col("invoices").desc(), "track_a", "track_b")
    )


def _line_revenue():
    return F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0))


def top_artists_by_country(store: Store, n: int = 5) -> DataFrame:
    """Best-selling artists (by id) per customer country by line revenue, ties at the cut-off kept.

    Line revenue is unit_price x quantity (0 when either is missing); only
    lines whose customer, track, album and artist exist count.  Invoices take
    on their customer's country first, so that lines shrink to one row per
    country and track before they meet the catalogue.
    """
    located = (
        store.invoices()
        .select("invoice_id", "customer_id")
        .join(store.customer.select("customer_id", "country"), "customer_id")
        .select("invoice_id", "country")
    )
    per_track = (
        store.lines()
        .join(located, "invoice_id")
        .groupBy("country", "track_id")
        .agg(F.sum(_line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    )
    artists = catalogue(store, genre=None).select("track_id", "artist_id", "artist_name")
    per_country = (
        per_track.join(artists, "track_id")
        .groupBy("country", "artist_id", "artist_name")
        .agg(money(F.sum("revenue")).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    )
    in_country = Window.partitionBy("country").orderBy(F.col("revenue").desc())
    return (
        per_country.withColumn("rank", F.rank().over(in_country).cast("bigint"))
        .where(F.col("rank") <= n)
        .orderBy(F.col("country").asc(), "rank", "artist_id")
    )


def genre_revenue_by_year(store: Store) -> DataFrame:
    """Line revenue and units per genre and calendar year (missing genre is its own group)."""
    dated = store.invoices().where(F.col("invoice_date").isNotNull()).select(
        "invoice_id", F.year("invoice_date").alias("year")
    )
    per_track = (
        store.lines()
        .join(dated, "invoice_id")
        .groupBy("track_id", "year")
        .agg(
            F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    genres = catalogue(store, artist=None, genre="left").select("track_id", F.col("genre_name").alias("genre"))
    return (
        per_track.join(genres, "track_id", "left")
        .groupBy("genre", "year")
        .agg(
            money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .select("genre", F.col("year").cast("int").alias("year"), "revenue", "units")
        .orderBy("genre", "year")
    )


# Reference SQL (DuckDB) stating what each report returns with default
# parameters; the tests run it over the same tables and compare.
_CUR = CURRENT_INVOICES_SQL
_LINES = UNIQUE_LINES_SQL

TRACK_SALES_RANK_SQL = f"""
WITH {_CUR}, {_LINES},
s AS (SELECT t.name AS track_name, a.name AS artist_name, g.name AS genre_name,
             CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales
      FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN album al ON al.album_id = t.album_id
      JOIN artist a ON a.artist_id = al.artist_id JOIN genre g ON g.genre_id = t.genre_id
      WHERE i.billing_country = 'USA' GROUP BY 1, 2, 3)
SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank FROM s"""

GENRE_SALES_RANK_SQL = f"""
WITH {_CUR}, {_LINES},
s AS (SELECT g.name AS genre, CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales
      FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
      WHERE i.billing_country = 'USA' GROUP BY 1)
SELECT *, dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS genre_rank FROM s"""

_SHARE_TOTAL = """tot AS (SELECT CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales
      FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id WHERE i.billing_country = 'USA')"""

GENRE_ARTIST_SHARE_SQL = f"""
WITH {_CUR}, {_LINES}, {_SHARE_TOTAL},
n AS (SELECT g.name AS genre, a.name AS artist, CAST(sum(i.total) AS DECIMAL(38,2)) AS genre_sales
      FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
      LEFT JOIN album al ON al.album_id = t.album_id LEFT JOIN artist a ON a.artist_id = al.artist_id
      WHERE i.billing_country = 'USA' GROUP BY 1, 2)
SELECT genre, artist, genre_sales, total_sales,
       {sql_percent_half_up('genre_sales', 'total_sales', scale=2)} AS percent_sales
FROM n, tot"""

GENRE_ARTIST_SHARE_RANKED_SQL = f"""
WITH base AS ({GENRE_ARTIST_SHARE_SQL})
SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY genre_sales DESC NULLS LAST) AS genre_rank
FROM base"""

GENRE_SHARE_SQL = f"""
WITH {_CUR}, {_LINES}, {_SHARE_TOTAL},
n AS (SELECT g.name AS genre, CAST(sum(i.total) AS DECIMAL(38,2)) AS genre_sales
      FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
      WHERE i.billing_country = 'USA' GROUP BY 1)
SELECT genre, genre_sales, total_sales,
       {sql_percent_half_up('genre_sales', 'total_sales', scale=2)} AS percent_sales
FROM n, tot"""

GENRE_ARTIST_SHARE_ABROAD_SQL = f"""
WITH {_CUR}, {_LINES},
tot AS (SELECT CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales
        FROM cur i JOIN lines l ON l.invoice_id = i.invoice_id WHERE i.billing_country <> 'USA'),
n AS (SELECT g.name AS genre, a.name AS artist, CAST(sum(i.total) AS DECIMAL(38,2)) AS genre_sales
      FROM cur i JOIN store_customer c ON c.customer_id = i.customer_id
      JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
      JOIN album al ON al.album_id = t.album_id JOIN artist a ON a.artist_id = al.artist_id
      WHERE c.country <> 'USA' GROUP BY 1, 2)
SELECT genre, artist, genre_sales, total_sales,
       {sql_percent_half_up('genre_sales', 'total_sales', scale=2)} AS percent_sales
FROM n, tot"""

_ALBUM_SALES = f"""
WITH {_CUR}, {_LINES},
s AS (SELECT al.title AS album_name, a.name AS artist_name, g.name AS genre_name,
             CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
      FROM cur i JOIN store_customer c ON c.customer_id = i.customer_id
      JOIN lines l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
      JOIN album al ON al.album_id = t.album_id JOIN artist a ON a.artist_id = al.artist_id
      WHERE c.country = 'USA' GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (ORDER BY total_sales DESC NULLS LAST, album_name ASC NULLS FIRST,
             artist_name ASC NULLS FIRST, genre_name ASC NULLS FIRST) AS sales_rank FROM s)"""

ALBUM_RECOMMENDATIONS_SQL = _ALBUM_SALES + "\nSELECT * FROM r"

TOP_ALBUM_RECOMMENDATIONS_SQL = _ALBUM_SALES + "\nSELECT * FROM r WHERE sales_rank <= 3"

ALLOCATED_TRACK_SALES_SQL = f"""
WITH {_CUR}, {_LINES},
l2 AS (SELECT l.track_id, coalesce(l.quantity, 0) AS q, i.total,
              sum(coalesce(l.quantity, 0)) OVER (PARTITION BY l.invoice_id) AS units
       FROM lines l JOIN cur i ON i.invoice_id = l.invoice_id
       WHERE i.total IS NOT NULL AND i.billing_country = 'USA'),
p AS (SELECT track_id, CAST(sum(q) AS BIGINT) AS units,
             sum(CAST(total AS DOUBLE) * q / units) AS allocated_sales
      FROM l2 WHERE units <> 0 GROUP BY track_id)
SELECT p.track_id, t.name AS track_name, p.units, p.allocated_sales
FROM p LEFT JOIN track t ON t.track_id = p.track_id"""

ARTIST_REVENUE_ALLOCATED_SQL = f"""
WITH {_CUR}, {_LINES},
l2 AS (SELECT l.track_id, coalesce(l.quantity, 0) AS q, i.total,
              sum(coalesce(l.quantity, 0)) OVER (PARTITION BY l.invoice_id) AS units
       FROM lines l JOIN cur i ON i.invoice_id = l.invoice_id
       WHERE i.total IS NOT NULL),
p AS (SELECT track_id, sum(q) AS units, sum(CAST(total AS DOUBLE) * q / units) AS allocated_sales
      FROM l2 WHERE units <> 0 GROUP BY track_id),
c AS (SELECT t.track_id, ar.artist_id, ar.name AS artist_name FROM track t
      JOIN album al ON al.album_id = t.album_id JOIN artist ar ON ar.artist_id = al.artist_id),
a AS (SELECT c.artist_id, c.artist_name, count(*) AS tracks_sold, CAST(sum(p.units) AS BIGINT) AS units,
             sum(p.allocated_sales) AS allocated_revenue
      FROM p LEFT JOIN c ON c.track_id = p.track_id GROUP BY 1, 2)
SELECT artist_id, artist_name, tracks_sold, units, allocated_revenue,
       CASE WHEN sum(allocated_revenue) OVER () <> 0
            THEN allocated_revenue * 100.0 / sum(allocated_revenue) OVER () END AS revenue_share
FROM a"""

GENRE_REVENUE_ALLOCATED_SQL = f"""
WITH {_CUR}, {_LINES},
l2 AS (SELECT l.track_id, coalesce(l.quantity, 0) AS q, i.total,
              sum(coalesce(l.quantity, 0)) OVER (PARTITION BY l.invoice_id) AS units
       FROM lines l JOIN cur i ON i.invoice_id = l.invoice_id
       WHERE i.total IS NOT NULL),
p AS (SELECT track_id, sum(q) AS units, sum(CAST(total AS DOUBLE) * q / units) AS allocated_sales
      FROM l2 WHERE units <> 0 GROUP BY track_id),
c AS (SELECT t.track_id, g.genre_id, g.name AS genre_name FROM track t JOIN genre g ON g.genre_id = t.genre_id),
a AS (SELECT c.genre_id, c.genre_name, count(*) AS tracks_sold, CAST(sum(p.units) AS BIGINT) AS units,
             sum(p.allocated_sales) AS allocated_revenue
      FROM p LEFT JOIN c ON c.track_id = p.track_id GROUP BY 1, 2)
SELECT genre_id, genre_name, tracks_sold, units, allocated_revenue,
       CASE WHEN sum(allocated_revenue) OVER () <> 0
            THEN allocated_revenue * 100.0 / sum(allocated_revenue) OVER () END AS revenue_share
FROM a"""

UNSOLD_TRACKS_SQL = """
SELECT track_id, name, album_id, genre_id, unit_price FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id
                  WHERE l.track_id = t.track_id)"""

MEDIA_TYPE_SALES_SQL = f"""
WITH {_LINES},
l2 AS (SELECT l.* FROM lines l WHERE l.invoice_id IN (SELECT invoice_id FROM invoice))
SELECT m.name AS media_type, CAST(sum(l2.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(l2.unit_price * l2.quantity), 0) AS DECIMAL(38,2)) AS line_revenue,
       count(DISTINCT l2.track_id) AS tracks_sold
FROM l2 LEFT JOIN track t ON t.track_id = l2.track_id
LEFT JOIN media_type m ON m.media_type_id = t.media_type_id
GROUP BY 1"""

CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT l.invoice_id, l.track_id FROM invoice_line l
           WHERE l.invoice_id IN (SELECT invoice_id FROM invoice))
SELECT x.track_id AS track_a, y.track_id AS track_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.track_id < y.track_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

TOP_ARTISTS_BY_COUNTRY_SQL = f"""
WITH {_CUR}, {_LINES},
a AS (SELECT c.country, ar.artist_id, ar.name AS artist_name,
             CAST(sum(coalesce(l.unit_price * l.quantity, 0)) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(l.quantity) AS BIGINT) AS units
      FROM lines l JOIN cur i ON i.invoice_id = l.invoice_id
      JOIN store_customer c ON c.customer_id = i.customer_id
      JOIN track t ON t.track_id = l.track_id JOIN album al ON al.album_id = t.album_id
      JOIN artist ar ON ar.artist_id = al.artist_id GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS rank FROM a)
SELECT * FROM r WHERE rank <= 5"""

GENRE_REVENUE_BY_YEAR_SQL = f"""
WITH {_CUR}, {_LINES}
SELECT g.name AS genre, CAST(year(i.invoice_date) AS INTEGER) AS year,
       CAST(coalesce(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units
FROM lines l JOIN cur i ON i.invoice_id = l.invoice_id
LEFT JOIN track t ON t.track_id = l.track_id LEFT JOIN genre g ON g.genre_id = t.genre_id
WHERE i.invoice_date IS NOT NULL GROUP BY 1, 2"""
