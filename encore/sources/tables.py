"""Declared schemas of the store's raw tables and the bundle that carries them.

The store delivers nine flat tables: a catalogue (genre, media_type, artist,
album, track), staff (employee), customers (store_customer) and sales
(invoice, invoice_line).  Every operator in this package takes a
:class:`Store` and returns a lazy DataFrame; little more than a count of the
lines runs until the caller asks for rows.

``invoice`` is a load log: an invoice can arrive several times, as exact
repeats or as later corrections.  ``invoice_line`` can repeat a delivered
line.  :meth:`Store.invoices` and :meth:`Store.lines` give the deduplicated
views every report works on; a bundle built from already-clean snapshots
(``clean=True``) hands them out unchanged, so a refresh job pays for the
deduplication shuffle once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Table name -> Spark DDL of the columns as the loads deliver them.
STORE_SCHEMAS: dict[str, str] = {
    "genre": "genre_id bigint, name string",
    "media_type": "media_type_id bigint, name string",
    "employee": (
        "employee_id bigint, last_name string, first_name string, title string, "
        "reports_to bigint, birthdate timestamp_ntz, hire_date timestamp_ntz, "
        "address string, city string, state string, country string, "
        "postal_code string, phone string, fax string, email string"
    ),
    "artist": "artist_id bigint, name string",
    "album": "album_id bigint, title string, artist_id bigint",
    "track": (
        "track_id bigint, name string, album_id bigint, media_type_id bigint, "
        "genre_id bigint, composer string, milliseconds bigint, bytes bigint, "
        "unit_price decimal(10,2)"
    ),
    "store_customer": (
        "customer_id bigint, first_name string, last_name string, company string, "
        "address string, city string, state string, country string, "
        "postal_code string, phone string, fax string, email string, "
        "support_rep_id bigint"
    ),
    "invoice": (
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
        "billing_address string, billing_city string, billing_state string, "
        "billing_country string, billing_postal_code string, "
        "total decimal(10,2), loaded_at timestamp_ntz"
    ),
    "invoice_line": (
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, "
        "unit_price decimal(10,2), quantity int"
    ),
}

STORE_TABLES: tuple[str, ...] = tuple(STORE_SCHEMAS)


def declared_schema(table: str) -> StructType:
    """The declared schema of one store table as a StructType."""
    return StructType.fromDDL(STORE_SCHEMAS[table])


def table_path(root: str, table: str) -> str:
    """Location of a table under a store folder (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one store table with its declared schema.

    Passing the schema skips footer-based inference on the driver, which
    matters when a table is spread over many thousands of files.
    """
    return spark.read.schema(declared_schema(table)).parquet(table_path(root, table))


@dataclass(frozen=True)
class Store:
    """The nine store tables as lazy DataFrames.

    ``clean`` says that ``invoice`` already holds one current row per
    invoice_id and ``invoice_line`` one row per invoice_line_id.
    """

    genre: DataFrame
    media_type: DataFrame
    employee: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    customer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    clean: bool = False

    @cached_property
    def tasks(self) -> int:
        """Over how many tasks invoices and their lines are spread, so that none holds too many."""
        from encore.plans.dedup import sales_tasks

        return sales_tasks(self.invoice_line)

    def invoice_ids(self) -> DataFrame:
        """The ids of all delivered invoices, clustered as :meth:`lines` are; they may repeat."""
        from encore.plans.dedup import by_invoice

        return by_invoice(self.invoice.select("invoice_id"), self.tasks)

    def invoices(self) -> DataFrame:
        """Current invoices: for each invoice_id the row with the latest loaded_at."""
        if self.clean:
            return self.invoice
        from encore.plans.dedup import current_invoices

        return current_invoices(self.invoice, self.tasks)

    def lines(self) -> DataFrame:
        """Invoice lines with each delivered invoice_line_id once."""
        if self.clean:
            return self.invoice_line
        from encore.plans.dedup import unique_lines

        return unique_lines(self.invoice_line, self.tasks)

    def table(self, name: str) -> DataFrame:
        """A table of the bundle by its store name."""
        return getattr(self, "customer" if name == "store_customer" else name)

    def with_tables(self, **tables: DataFrame) -> "Store":
        """A copy of the bundle with some tables replaced."""
        renamed = {("customer" if k == "store_customer" else k): v for k, v in tables.items()}
        return replace(self, **renamed)


def load_store(spark: SparkSession, root: str, clean: bool = False) -> Store:
    """Read the nine store tables under ``root`` with their declared schemas."""
    tables = {name: read_table(spark, root, name) for name in STORE_TABLES}
    tables["customer"] = tables.pop("store_customer")
    return Store(clean=clean, **tables)
