"""Resolve not-modified captures of a web archive.

A crawler that meets an unchanged page stores a revisit record: headers, but no
content.  It stands for the latest earlier full response to the same URL, if
the validators of both agree, with the headers that a not-modified answer may
update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port and fragment; query arguments in order."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, "^[^/?]*", 0)), "^www\\.|:(80|443)$", "")
    path = F.regexp_extract(plain, "^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, "\\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame, slot: str = "hour") -> DataFrame:
    """(record_id, url, time, source_id, status, headers) for every revisit.

    ``records`` has record_id, url, time, kind (``response`` or ``revisit``),
    digest and headers, a map with lower-case names.  ``status`` is

    * ``resolved``: ``source_id`` is the response it stands for;
    * ``changed``: a validator or the digest that both have differs;
    * ``unmatched``: there is no earlier response (nor if URL or time is null).

    ``headers`` are those of the source, updated; for others, the revisit's own.
    Of responses at the same time the one with the greatest id counts, and a
    response is earlier only if its time is.  Repeated rows stay.

    The join goes by time slots, so the captures of a busy URL spread over many
    tasks: within a slot the latest response comes from the slot itself, or
    else from the last slot before it that has any.
    """
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    rows = records.select(
        "record_id",
        "url",
        "time",
        "kind",
        "digest",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("site"),
        F.date_trunc(slot, "time").alias("slot"),
        F.unix_micros(F.col("time").cast("timestamp")).alias("at"),
    )
    full = F.when(F.col("kind") == "response", F.struct("record_id", "digest", "headers"))
    rank = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    known = F.col("site").isNotNull() & F.col("at").isNotNull()

    per_slot = rows.where(known).groupBy("site", "slot").agg(F.max_by(full, rank).alias("latest"))
    before = Window.partitionBy("site").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slot.select("site", "slot", F.last("latest", ignorenulls=True).over(before).alias("carried"))

    # Rows without URL or time are dealt out by their own ids; they match nothing.
    place = F.when(known, F.lit(0)).otherwise(F.xxhash64("record_id"))
    within = Window.partitionBy("site", "slot", place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.when(known, F.max_by(full, rank).over(within))).where("kind = 'revisit'")
    found = near.join(carried, ["site", "slot"], "left").withColumn("source", F.coalesce("near", "carried"))

    old = F.col("source.headers")
    differs = F.lit(False)
    for mine, theirs in [(tag(F.col("headers")), tag(old)), (F.col("headers")["last-modified"], old["last-modified"]), (F.col("digest"), F.col("source.digest"))]:
        differs = differs | F.coalesce(mine != theirs, F.lit(False))
    status = F.when(F.col("source").isNull(), "unmatched").when(differs, "changed").otherwise("resolved")
    news = F.map_filter("headers", lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(news), k)), news)
    resolved = F.col("status") == "resolved"
    return found.withColumn("status", status).select(
        "record_id",
        "url",
        "time",
        F.when(resolved, F.col("source.record_id")).alias("source_id"),
        "status",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
    )
