"""Joins between the two sales grains.

Money lives on the invoice; products and quantities on its lines.  These
helpers attach current-invoice columns to deduplicated lines and roll facts
up to a customer before any customer attributes are joined, so the one
wholesale account that places a sizeable share of all invoices becomes one
row before it meets a join (partial aggregation absorbs hot keys; a join on
a hot key would not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import Store


def lines_with_invoice(store: Store, *invoice_cols: str, invoices: DataFrame | None = None) -> DataFrame:
    """Unique lines of current invoices, each carrying the named invoice columns.

    Lines whose invoice is not current (or unknown) are dropped.  Both sides
    are clustered on invoice_id, so the join adds no exchange of its own.
    """
    inv = store.invoices() if invoices is None else invoices
    return store.lines().join(inv.select("invoice_id", *invoice_cols), "invoice_id")


def tracks_bought(lines: DataFrame, tasks: int) -> DataFrame:
    """(customer_id, track_id) of ``lines``, each pair once, told apart in ``tasks`` tasks.

    Most tracks are bought once by a customer, so there are nearly as many
    pairs as lines.  Two ids compress to a few bytes; adaptive execution, which goes by
    that size, would have one task hold millions of pairs.
    """
    pairs = lines.select("customer_id", "track_id")
    return pairs.repartition(tasks, "customer_id", "track_id").distinct()


def of_known_customers(per_customer: DataFrame, store: Store) -> DataFrame:
    """The rows whose customer_id names a row of store_customer.

    Meant for facts already rolled up per customer: applied to raw invoices it
    would bring every invoice of the wholesale account to one task.
    """
    return per_customer.join(store.customer.select("customer_id"), "customer_id", "left_semi")


def catalogue(store: Store, artist: str | None = "inner", genre: str | None = "inner") -> DataFrame:
    """track_id with its track, album, artist and genre names; one row per track.

    ``artist`` and ``genre`` give the join type of each link: ``"inner"``
    keeps only tracks whose link exists, ``"left"`` keeps the track with a
    NULL name, ``None`` leaves the link out.  The artist link runs through
    the album (track -> album -> artist).  One row per track means facts
    rolled up per track_id are never multiplied by the join.
    """
    t = store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    if artist:
        album = store.album.select("album_id", F.col("title").alias("album_name"), "artist_id")
        names = store.artist.select("artist_id", F.col("name").alias("artist_name"))
        t = t.join(album, "album_id", artist).join(names, "artist_id", artist)
    if genre:
        g = store.genre.select("genre_id", F.col("name").alias("genre_name"))
        t = t.join(g, "genre_id", genre)
    return t
