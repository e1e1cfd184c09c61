"""How customers buy: totals, frequency, order value, tenure, affinity, value.

Facts are rolled up per invoice (lines joined to their co-partitioned
invoice) and then per customer_id before customer names are attached.  The
wholesale account that places a noticeable share of all invoices is one row
by the time it meets a join; partial aggregation absorbs it on the way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import day, full_name, money, percent_half_up, ratio_half_up
from encore.functions.dates import month_start
from encore.functions.numeric import sql_percent_half_up, sql_ratio_half_up
from encore.plans.dedup import CURRENT_INVOICES_SQL, UNIQUE_LINES_SQL
from encore.plans.ranking import value_ranks
from encore.plans.sales import catalogue, lines_with_invoice, of_known_customers, tracks_bought
from encore.session import work_dir
from encore.sources.tables import Store


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A report date as a literal; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _line_facts(store: Store) -> DataFrame:
    """Per invoice_id: number of unique lines and quantity sum / count."""
    return store.lines().groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("q_sum"),
        F.count("quantity").alias("q_count"),
    )


def customer_sales_totals(store: Store) -> DataFrame:
    """Units and sales per customer, every customer included.

    Sales use the per-line measure: an invoice's total counts once per line,
    and once for an invoice without lines.  Both figures are NULL for a
    customer with no current invoice.
    """
    per_invoice = (
        store.invoices()
        .select("invoice_id", "customer_id", "total")
        .join(_line_facts(store), "invoice_id", "left")
        .select(
            "customer_id",
            (F.col("total") * F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1))).alias("sales"),
            "q_sum",
        )
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum("q_sum").alias("total_quantity"), F.sum("sales").alias("total_sales")
    )
    return (
        store.customer.select("customer_id", "first_name", "last_name")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
            money("total_sales").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), "customer_id")
    )


def _with_names(per_customer: DataFrame, store: Store, name: str = "customer_name") -> DataFrame:
    names = store.customer.select("customer_id", full_name().alias(name))
    return per_customer.join(names, "customer_id")


def yearly_purchase_frequency(store: Store) -> DataFrame:
    """Invoices per customer and calendar year (a NULL date is its own year group)."""
    counts = (
        store.invoices()
        .groupBy("customer_id", F.year("invoice_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("purchase_frequency"))
    )
    return (
        _with_names(counts, store)
        .select("customer_id", "customer_name", "year", "purchase_frequency")
        .orderBy(F.col("customer_id").asc(), F.col("year").desc())
    )


def average_order_value(store: Store) -> DataFrame:
    """Exact mean invoice total per buying customer, rounded half away from zero to the cent."""
    means = store.invoices().groupBy("customer_id").agg(
        F.sum("total").alias("_sum"), F.count("total").alias("_n")
    )
    return (
        _with_names(means, store)
        .select(
            "customer_id",
            "customer_name",
            ratio_half_up("_sum", "_n", places=2, scale=2).alias("average_order_value"),
        )
        .orderBy(F.col("average_order_value").desc_nulls_last(), "customer_id")
    )


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Customers who bought tracks of at least ``min_genres`` distinct genres.

    Lines whose track or genre is missing count in neither figure.
    """
    bought = tracks_bought(lines_with_invoice(store, "customer_id"), store.tasks)
    genres = store.track.select("track_id", "genre_id").join(
        store.genre.select("genre_id"), "genre_id", "left_semi"
    )
    counts = (
        bought.join(genres, "track_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("genre_id").alias("genre_count"), F.count(F.lit(1)).alias("track_count"))
        .where(F.col("genre_count") >= min_genres)
    )
    return (
        _with_names(counts, store, "customer")
        .select("customer_id", "customer", "genre_count", "track_count")
        .orderBy(F.col("genre_count").desc(), "customer_id")
    )


def _invoice_facts(store: Store) -> DataFrame:
    """Current invoices that have lines, with line facts."""
    return (
        store.invoices()
        .select("invoice_id", "customer_id", "invoice_date", "total")
        .join(_line_facts(store), "invoice_id")
        .withColumn("day", day("invoice_date"))
    )


def _tenure(store: Store, long_term_days: int) -> DataFrame:
    facts = _invoice_facts(store)
    per_customer = facts.groupBy("customer_id").agg(
        F.min("day").alias("first_purchase_date"),
        F.max("day").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("purchase_frequency"),
        F.sum("n_lines").alias("lines"),
        F.sum("q_sum").alias("q_sum"),
        F.sum("q_count").alias("q_count"),
        F.sum(F.col("total") * F.col("n_lines")).alias("line_total_sum"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("n_lines"))).alias("line_total_count"),
        F.sum("total").alias("total_sum"),
        F.count("total").alias("total_count"),
    )
    date_diff = F.datediff("last_purchase_date", "first_purchase_date")
    return of_known_customers(per_customer, store).withColumn("date_diff", date_diff.cast("int")).withColumn(
        "category_type",
        F.when(F.col("date_diff") > long_term_days, F.lit("Long Term")).otherwise(F.lit("New")),
    )


def customer_tenure_segments(store: Store, long_term_days: int = 1000) -> DataFrame:
    """Purchase span, invoices, basket size and line-weighted spend per buying customer.

    Basket size is the mean quantity per line; spend is the mean invoice
    total over lines.  'Long Term' when the span exceeds ``long_term_days``.
    """
    names = store.customer.select("customer_id", "first_name", "last_name")
    return (
        _tenure(store, long_term_days)
        .join(names, "customer_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "first_purchase_date",
            "last_purchase_date",
            "purchase_frequency",
            ratio_half_up("q_sum", "q_count", places=0).alias("avg_basket_size"),
            ratio_half_up("line_total_sum", "line_total_count", places=2, scale=2).alias("avg_spending_amount"),
            "date_diff",
            "category_type",
        )
        .orderBy("customer_id")
    )


def segment_comparison(store: Store, long_term_days: int = 1000) -> DataFrame:
    """Long Term versus New customers at invoice grain: frequency, basket and spend."""
    per_segment = _tenure(store, long_term_days).groupBy("category_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchase_frequency").alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("q_sum").alias("units"),
        F.sum("total_sum").alias("total_sum"),
        F.sum("total_count").alias("total_count"),
    )
    return per_segment.select(
        "category_type",
        "customers",
        ratio_half_up("invoices", "customers").alias("invoices_per_customer"),
        ratio_half_up("lines", "invoices").alias("lines_per_invoice"),
        ratio_half_up("units", "invoices").alias("units_per_invoice"),
        ratio_half_up("total_sum", "total_count", scale=2).alias("spend_per_invoice"),
    ).orderBy("category_type")


def customer_affinity(store: Store) -> DataFrame:
    """Units and sales per customer, artist and genre; every current invoice counts.

    Missing links give NULL names; an invoice without lines adds one row with
    NULL artist, genre and quantity; an unknown customer gives NULL customer
    columns.  Facts are rolled up per (invoice customer, track) before the
    catalogue join and per (invoice customer, artist, genre) before the
    customer join.
    """
    rows = store.invoices().select("invoice_id", F.col("customer_id").alias("_cid"), "total").join(
        store.lines().select("invoice_id", "track_id", "quantity"), "invoice_id", "left"
    )
    per_track = rows.groupBy("_cid", "track_id").agg(
        F.sum("quantity").alias("q"), F.sum("total").alias("s")
    )
    names = catalogue(store, artist="left", genre="left").select("track_id", "artist_name", "genre_name")
    per_pair = (
        per_track.join(names, "track_id", "left")
        .groupBy("_cid", "artist_name", "genre_name")
        .agg(F.sum("q").alias("q"), F.sum("s").alias("s"))
    )
    customers = store.customer.select(F.col("customer_id").alias("_cid"), "customer_id", "first_name", "last_name")
    return (
        per_pair.join(customers, "_cid", "left")
        .groupBy("customer_id", "first_name", "last_name", "artist_name", "genre_name")
        .agg(F.sum("q").cast("bigint").alias("total_quantity"), money(F.sum("s")).alias("total_sales"))
        .orderBy(F.col("customer_id").asc(), F.col("total_quantity").desc())
    )


def customer_lifetime_value(store: Store, as_of: dt.date | str | None = None) -> DataFrame:
    """Tenure, invoices, spend, spend per invoice and recency per buying customer.

    ``as_of`` (default today) is the date recency is measured to.
    """
    per_customer = (
        store.invoices()
        .withColumn("day", day("invoice_date"))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("purchase_frequency"),
            money(F.sum("total")).alias("total_spent"),
        )
    )
    return (
        _with_names(per_customer, store, "customer")
        .select(
            "customer_id",
            "customer",
            F.datediff("last_day", "first_day").cast("int").alias("tenure_days"),
            "purchase_frequency",
            "total_spent",
            ratio_half_up("total_spent", "purchase_frequency", places=2, scale=2).alias("avg_order_value"),
            F.datediff(as_of_date(as_of), F.col("last_day")).cast("int").alias("days_since_last_purchase"),
        )
        .orderBy(F.col("days_since_last_purchase").desc(), "customer_id")
    )


def top_track_per_customer(store: Store) -> DataFrame:
    """Each customer's most-bought track by units (ties: smallest track_id).

    The per-customer top-1 is a row_number against a literal, which Spark
    evaluates as a group limit before the shuffle.
    """
    units = (
        store.lines()
        .join(store.invoices().select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id")
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units"))
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.col("units").desc(), F.col("track_id").asc())
    top = units.withColumn("_n", F.row_number().over(best_first)).where(F.col("_n") == 1).drop("_n")
    names = store.track.select("track_id", F.col("name").alias("track_name"))
    return of_known_customers(top, store).join(names, "track_id", "left").select("customer_id", "track_id", "track_name", "units").orderBy(
        "customer_id"
    )


def customer_rfm_segments(store: Store, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per buying customer.

    score = 1 + floor(5 w / N), where w counts customers strictly worse on the
    measure and N all scored customers; equal values score equally.  The
    ranks behind w are computed in parallel over distinct values.
    """
    base = (
        store.invoices()
        .where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(day("invoice_date")).alias("last_day"),
            F.count(F.lit(1)).alias("frequency"),
            money(F.sum(F.coalesce(F.col("total"), F.lit(0)))).alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(as_of_date(as_of), F.col("last_day")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    # The per-customer table feeds three rankings and the final join:
    # materialise it once in the shared work folder.
    work_dir(store.invoice.sparkSession)
    base = of_known_customers(base, store).checkpoint()
    # Larger recency is worse; smaller frequency or spend is worse.  A rank
    # with the worse values first counts exactly the strictly worse rows.
    # Each measure is ranked over its own distinct values and joined back,
    # so the per-customer table is read once per measure, never nested.
    scored = base
    for measure, w, worse_is_larger in (
        ("recency_days", "_wr", True),
        ("frequency", "_wf", False),
        ("monetary", "_wm", False),
    ):
        ranks = value_ranks(base, measure, w, descending=worse_is_larger).withColumnRenamed("_value", f"_v{w}")
        scored = scored.join(ranks, scored[measure].eqNullSafe(ranks[f"_v{w}"])).drop(f"_v{w}")
    n = base.agg(F.count(F.lit(1)).alias("_N"))
    scored = scored.crossJoin(F.broadcast(n))

    def score(w: str) -> Column:
        return (F.lit(1) + F.call_function("div", (F.col(w) - 1) * 5, F.col("_N"))).cast("int")

    return (
        scored.select(
            "customer_id",
            "recency_days",
            "frequency",
            "monetary",
            score("_wr").alias("r_score"),
            score("_wf").alias("f_score"),
            score("_wm").alias("m_score"),
        )
        .withColumn("rfm", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
        .orderBy("customer_id")
    )


def support_rep_performance(store: Store) -> DataFrame:
    """Customers, buyers, invoices and revenue per employee (all employees listed)."""
    per_customer = store.invoices().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")
    )
    per_rep = (
        store.customer.select("customer_id", "support_rep_id")
        .join(per_customer, "customer_id", "left")
        .groupBy("support_rep_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("invoices").alias("buyers"),
            F.sum("invoices").alias("invoices"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumnRenamed("support_rep_id", "employee_id")
    )
    return (
        store.employee.select("employee_id", full_name().alias("employee_name"), "title")
        .join(per_rep, "employee_id", "left")
        .select(
            "employee_id",
            "employee_name",
            "title",
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
            F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
            money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "employee_id")
    )


def repeat_purchase_rate(store: Store) -> DataFrame:
    """Per customer country: buyers, buyers with two or more invoices, and their share."""
    per_customer = store.invoices().groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.join(store.customer.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("repeat_buyers"),
        )
        .withColumn("repeat_percent", percent_half_up("repeat_buyers", "buyers"))
        .orderBy(F.col("repeat_percent").desc())
    )


def basket_size_distribution(store: Store) -> DataFrame:
    """Invoices and revenue per number of lines on the invoice (0 included)."""
    per_invoice = store.invoices().select("invoice_id", "total").join(_line_facts(store), "invoice_id", "left")
    return (
        per_invoice.groupBy(F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("invoices"), money(F.coalesce(F.sum("total"), F.lit(0))).alias("revenue"))
        .orderBy("line_count")
    )


def customer_cohort_retention(store: Store) -> DataFrame:
    """Share of each first-purchase month's customers active in each later month."""
    months = (
        store.invoices()
        .where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .select("customer_id", month_start("invoice_date").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    activity = months.join(first, "customer_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customer_id"
    )
    active = activity.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(sizes, "cohort")
        .withColumn("retention_percent", percent_half_up("active_customers", "cohort_size"))
        .orderBy("cohort", "months_since")
    )


# Reference SQL (DuckDB) stating what each report returns with default
# parameters; the tests run it over the same tables and compare.
_CUR = CURRENT_INVOICES_SQL
_LINES = UNIQUE_LINES_SQL
_EXISTING = "ci AS (SELECT i.* FROM cur i WHERE i.customer_id IN (SELECT customer_id FROM store_customer))"

CUSTOMER_SALES_TOTALS_SQL = f"""
WITH {_CUR}, {_LINES},
r AS (SELECT i.customer_id, i.total, l.quantity FROM cur i LEFT JOIN lines l ON l.invoice_id = i.invoice_id),
a AS (SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS q, CAST(sum(total) AS DECIMAL(38,2)) AS s
      FROM r GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       a.q AS total_quantity, a.s AS total_sales
FROM store_customer c LEFT JOIN a ON a.customer_id = c.customer_id"""

YEARLY_PURCHASE_FREQUENCY_SQL = f"""
WITH {_CUR}, {_EXISTING}
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(year(i.invoice_date) AS INTEGER) AS year, count(*) AS purchase_frequency
FROM ci i JOIN store_customer c ON c.customer_id = i.customer_id GROUP BY 1, 2, 3"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {_CUR}, {_EXISTING},
a AS (SELECT customer_id, sum(total) AS s, count(total) AS n FROM ci GROUP BY 1)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       {sql_ratio_half_up('a.s', 'a.n', places=2, scale=2)} AS average_order_value
FROM a JOIN store_customer c ON c.customer_id = a.customer_id"""

MULTI_GENRE_CUSTOMERS_SQL = f"""
WITH {_CUR}, {_LINES}, {_EXISTING},
a AS (SELECT i.customer_id, count(DISTINCT t.genre_id) AS genre_count, count(DISTINCT t.track_id) AS track_count
      FROM ci i JOIN lines l ON l.invoice_id = i.invoice_id JOIN track t ON t.track_id = l.track_id
      JOIN genre g ON g.genre_id = t.genre_id GROUP BY 1)
SELECT a.customer_id, c.first_name || ' ' || c.last_name AS customer, genre_count, track_count
FROM a JOIN store_customer c ON c.customer_id = a.customer_id WHERE genre_count >= 3"""

_TENURE = f"""
WITH {_CUR}, {_LINES}, {_EXISTING},
r AS (SELECT i.customer_id, i.invoice_id, CAST(i.invoice_date AS DATE) AS d, i.total, l.quantity
      FROM ci i JOIN lines l ON l.invoice_id = i.invoice_id),
t AS (SELECT customer_id, min(d) AS first_purchase_date, max(d) AS last_purchase_date,
             count(DISTINCT invoice_id) AS purchase_frequency,
             sum(quantity) AS qs, count(quantity) AS qn, sum(total) AS ts, count(total) AS tn,
             CAST(datediff('day', min(d), max(d)) AS INTEGER) AS date_diff
      FROM r GROUP BY 1),
seg AS (SELECT *, CASE WHEN date_diff > 1000 THEN 'Long Term' ELSE 'New' END AS category_type FROM t)"""

CUSTOMER_TENURE_SEGMENTS_SQL = _TENURE + f"""
SELECT s.customer_id, c.first_name, c.last_name, first_purchase_date, last_purchase_date, purchase_frequency,
       {sql_ratio_half_up('qs', 'qn', places=0)} AS avg_basket_size,
       {sql_ratio_half_up('ts', 'tn', places=2, scale=2)} AS avg_spending_amount,
       date_diff, category_type
FROM seg s JOIN store_customer c ON c.customer_id = s.customer_id"""

SEGMENT_COMPARISON_SQL = _TENURE + f""",
inv AS (SELECT s.category_type, r.invoice_id, any_value(r.total) AS total, count(*) AS lines,
               sum(r.quantity) AS units
        FROM r JOIN seg s ON s.customer_id = r.customer_id GROUP BY 1, 2),
a AS (SELECT category_type, count(*) AS invoices, sum(lines) AS lines, sum(units) AS units,
             sum(total) AS ts, count(total) AS tn FROM inv GROUP BY 1),
n AS (SELECT category_type, count(*) AS customers FROM seg GROUP BY 1)
SELECT n.category_type, n.customers,
       {sql_ratio_half_up('a.invoices', 'n.customers')} AS invoices_per_customer,
       {sql_ratio_half_up('a.lines', 'a.invoices')} AS lines_per_invoice,
       {sql_ratio_half_up('a.units', 'a.invoices')} AS units_per_invoice,
       {sql_ratio_half_up('a.ts', 'a.tn', scale=2)} AS spend_per_invoice
FROM n JOIN a ON a.category_type = n.category_type"""

CUSTOMER_AFFINITY_SQL = f"""
WITH {_CUR}, {_LINES}
SELECT c.customer_id, c.first_name, c.last_name, ar.name AS artist_name, g.name AS genre_name,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, CAST(sum(i.total) AS DECIMAL(38,2)) AS total_sales
FROM cur i LEFT JOIN lines l ON l.invoice_id = i.invoice_id
LEFT JOIN track t ON t.track_id = l.track_id LEFT JOIN album al ON al.album_id = t.album_id
LEFT JOIN artist ar ON ar.artist_id = al.artist_id LEFT JOIN genre g ON g.genre_id = t.genre_id
LEFT JOIN store_customer c ON c.customer_id = i.customer_id
GROUP BY 1, 2, 3, 4, 5"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_CUR}, {_EXISTING},
a AS (SELECT customer_id, min(CAST(invoice_date AS DATE)) AS f, max(CAST(invoice_date AS DATE)) AS l,
             count(*) AS n, CAST(sum(total) AS DECIMAL(38,2)) AS s FROM ci GROUP BY 1)
SELECT a.customer_id, c.first_name || ' ' || c.last_name AS customer,
       CAST(datediff('day', f, l) AS INTEGER) AS tenure_days, n AS purchase_frequency, s AS total_spent,
       {sql_ratio_half_up('s', 'n', places=2, scale=2)} AS avg_order_value,
       CAST(datediff('day', l, DATE '2022-01-01') AS INTEGER) AS days_since_last_purchase
FROM a JOIN store_customer c ON c.customer_id = a.customer_id"""

TOP_TRACK_PER_CUSTOMER_SQL = f"""
WITH {_CUR}, {_LINES}, {_EXISTING},
u AS (SELECT i.customer_id, l.track_id, CAST(sum(coalesce(l.quantity, 0)) AS BIGINT) AS units
      FROM ci i JOIN lines l ON l.invoice_id = i.invoice_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, track_id) AS rn FROM u)
SELECT r.customer_id, r.track_id, t.name AS track_name, r.units
FROM r LEFT JOIN track t ON t.track_id = r.track_id WHERE rn = 1"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH {_CUR}, {_EXISTING},
b AS (SELECT customer_id, CAST(datediff('day', max(CAST(invoice_date AS DATE)), DATE '2022-01-01') AS INTEGER)
             AS recency_days, count(*) AS frequency, CAST(sum(coalesce(total, 0)) AS DECIMAL(38,2)) AS monetary
      FROM ci WHERE invoice_date IS NOT NULL GROUP BY 1),
w AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
             rank() OVER (ORDER BY frequency) - 1 AS wf, rank() OVER (ORDER BY monetary) - 1 AS wm,
             count(*) OVER () AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * wr) // n AS INTEGER) AS r_score, CAST(1 + (5 * wf) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * wm) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * wr) // n AS VARCHAR) || CAST(1 + (5 * wf) // n AS VARCHAR) || CAST(1 + (5 * wm) // n AS VARCHAR)
           AS rfm
FROM w"""

SUPPORT_REP_PERFORMANCE_SQL = f"""
WITH {_CUR},
pc AS (SELECT customer_id, count(*) AS n, sum(total) AS s FROM cur GROUP BY 1),
pr AS (SELECT c.support_rep_id, count(*) AS customers, count(pc.n) AS buyers, sum(pc.n) AS invoices,
              sum(pc.s) AS revenue
       FROM store_customer c LEFT JOIN pc ON pc.customer_id = c.customer_id GROUP BY 1)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.title,
       CAST(coalesce(customers, 0) AS BIGINT) AS customers, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers,
       CAST(coalesce(invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM employee e LEFT JOIN pr ON pr.support_rep_id = e.employee_id"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_CUR}, {_EXISTING},
pc AS (SELECT customer_id, count(*) AS n FROM ci GROUP BY 1),
a AS (SELECT c.country, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers
      FROM pc JOIN store_customer c ON c.customer_id = pc.customer_id GROUP BY 1)
SELECT country, buyers, repeat_buyers, {sql_percent_half_up('repeat_buyers', 'buyers')} AS repeat_percent FROM a"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_CUR}, {_LINES},
n AS (SELECT invoice_id, count(*) AS k FROM lines GROUP BY 1)
SELECT CAST(coalesce(n.k, 0) AS BIGINT) AS line_count, count(*) AS invoices,
       CAST(coalesce(sum(i.total), 0) AS DECIMAL(38,2)) AS revenue
FROM cur i LEFT JOIN n ON n.invoice_id = i.invoice_id GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CUR},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
      FROM cur WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT f.cohort, CAST(datediff('month', f.cohort, m.month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN f ON f.customer_id = m.customer_id GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort, a.months_since, a.active_customers, s.cohort_size,
       {sql_percent_half_up('a.active_customers', 's.cohort_size')} AS retention_percent
FROM a JOIN s ON s.cohort = a.cohort"""
