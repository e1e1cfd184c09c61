"""Drop lines that many documents share, such as notices and navigation.

1. Each text is exploded into its normalised lines, kept as 128-bit hashes.
2. Every document counts once for each of its hashes.
3. The places of lines whose hash is common go back to their document, which
   is put together again from its other lines, in order.

A line on a third of all documents would bring a third of all places to one
task.  The few most frequent lines are therefore broadcast; a line is one of
them if it has at least a thousandth of all counts, so there are at most 1,000.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import work_dir

BLANKS = " \t\n\v\f\r"
MOST_FREQUENT = 1000


def _hashes(*values: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes."""
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def _common_places(lines: DataFrame, min_documents: int) -> DataFrame:
    """(d1, d2, places): where each document holds common lines, from its ``lines`` (place, k1, k2)."""
    once = lines.select(F.explode(F.array_distinct(F.transform("lines", lambda x: F.struct(x["k1"], x["k2"])))).alias("k"))
    counted = once.groupBy("k.k1", "k.k2").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * MOST_FREQUENT >= total
    few = F.broadcast(counted.where(frequent).select("k1", "k2"))
    places = lines.select("d1", "d2", F.inline("lines"))
    held = places.join(few, ["k1", "k2"], "left_semi").union(
        places.join(few, ["k1", "k2"], "left_anti").join(counted.where(~frequent), ["k1", "k2"], "left_semi")
    )
    return held.groupBy("d1", "d2").agg(F.collect_set("place").alias("places"))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` rows hold, plus ``n_lines`` and ``n_dropped``.

    Lines end at line feeds.  They are compared without white space at their
    ends, A-Z as a-z, and stay if ``min_chars`` is more than what then remains.
    ``n_lines`` counts the lines before any is dropped.

    A null or empty text is one empty line and becomes an empty text, as does a
    text that loses all its lines.  Each row counts as a document of its own,
    also where rows or ids repeat or ids are null.  Columns of ``docs`` that are
    called ``n_lines`` or ``n_dropped`` are replaced.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    d1, d2 = _hashes(F.col(id_column), text)
    lowered = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n")
    keys = F.transform(lowered, lambda line, i: F.struct(i.alias("place"), F.btrim(line, F.lit(BLANKS)).alias("key")))
    keys = F.filter(keys, lambda x: F.length(x["key"]) >= min_chars)
    hashed = F.transform(keys, lambda x: F.struct(x["place"], *[h.alias(k) for h, k in zip(_hashes(x["key"]), ("k1", "k2"), strict=True)]))
    lines = docs.select(d1.alias("d1"), d2.alias("d2"), hashed.alias("lines")).checkpoint()

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), d1.alias("d1"), d2.alias("d2"))
    joined = rows.join(_common_places(lines, min_documents), ["d1", "d2"], "left")
    parts = F.split(F.coalesce(F.col("row")[text_column], F.lit("")), "\n")
    joined = joined.select("row", parts.alias("parts"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "places")
    found = {
        text_column: F.array_join(F.transform(kept, lambda i: F.col("parts")[i]), "\n"),
        "n_lines": F.size("parts").cast("long"),
        "n_dropped": F.size("places").cast("long"),
    }
    others = {c: F.col("row")[c] for c in docs.columns}
    return joined.select(*[c.alias(name) for name, c in (others | found).items()])
