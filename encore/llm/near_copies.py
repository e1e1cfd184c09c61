"""Find near copies among documents by the Jaccard similarity of word shingles.

Documents with equal shingle sets form a class, and classes are compared:

1. Each class keeps a bottom-k sketch, the k least of its shingles' hashes.
2. Inverted lists of the retained values name candidates.  Two similar
   sketches differ in few values, so the rarest part of each is bound to share
   one, and only that part is listed.  Values that many unlike documents share
   (a common passage) are listed by documents that hold little else.
3. The members of a list meet in the family of the list's first member.  There
   the sketch of the union estimates the similarity of each two members, and
   the full sets of those that may be similar are compared exactly.  A family
   hands on one link per member and group, not all pairs.
4. Connected components of the links are the groups.

Large families are dealt out in blocks of bounded volume, and each two blocks
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.slices import text_slices
from encore.llm.words import mixed, shingle_sets
from encore.plans.components import connected_components
from encore.plans.skew import join_spread
from encore.session import work_dir

SKETCH = 48
FINE_SKETCH = 128
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1_000_000
DEVIATIONS = 6  # how far chance may lead a sketch astray
SLICE = 1 << 20


def _rare_part(size: int, similarity: float) -> int:
    """How many values of a sketch a similar one may lack."""
    apart = 1 - similarity
    return min(size, ceil(apart * size + DEVIATIONS * sqrt(apart * similarity * size)))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, high, low, sketch): ``high`` and ``low`` identify the whole set."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                sets = shingle_sets(texts, width)
                least = [s[:SKETCH].astype(np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, least)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)),
                        pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(least))),
                    ],
                    ["id", "n_shingles", "high", "low", "sketch"],
                )

    return docs.mapInArrow(scan, "id long, n_shingles long, high long, low long, sketch array<long>")


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """(node, family): every two similar classes have a family in common."""
    values = classes.select("node", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # Sketches of a small set and of all sets similar to it are the sets themselves: no allowance for chance there.
    part = F.when(F.col("n_shingles") <= int(SKETCH * similarity), F.floor(F.col("held") * (1 - similarity) + 1e-9)).otherwise(_rare_part(SKETCH, similarity))
    shared = values.join(common, "value").groupBy("node", "held", part.cast("int").alias("part")).agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
    # Values that nobody else holds are the rarest; they take their places in the part unseen.
    room = F.col("part") + 1 - (F.col("held") - F.size("values"))
    listed = shared.where(room > 0).select("node", F.explode(F.slice("values", 1, room)).alias("v")).select("node", "v.value").checkpoint()
    first = listed.groupBy("value").agg(F.min(F.struct(F.xxhash64("node").alias("rank"), "node"))["node"].alias("family"), F.count("*").alias("n")).where("n > 1")
    return join_spread(listed, first, "value", by="node").select("node", "family").distinct()


def _similar_pairs(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that connect all that are similar."""
    n = len(sets)
    sketch = np.full((n, FINE_SKETCH), np.iinfo(np.uint64).max)
    for row, s in zip(sketch, sets, strict=True):
        row[: min(len(s), FINE_SKETCH)] = s[:FINE_SKETCH]
    size = np.array([len(s) for s in sets])
    reach = np.where(size > FINE_SKETCH, sketch[:, -1], np.iinfo(np.uint64).max - np.uint64(1))
    both = _overlaps([s[:FINE_SKETCH] for s in sets])
    within = np.stack([(sketch <= r).sum(axis=1) for r in reach])  # [i, j]: values of j in the reach of i
    union = within + within.T - both
    maybe = both >= (similarity - DEVIATIONS * sqrt(similarity * (1 - similarity) / FINE_SKETCH)) * union
    maybe &= np.minimum.outer(size, size) >= similarity * np.maximum.outer(size, size) - 1e-6
    np.fill_diagonal(maybe, False)
    rows = np.flatnonzero(maybe.any(axis=1))
    if not len(rows):
        return []
    both = _overlaps([sets[r] for r in rows])
    union = np.add.outer(size[rows], size[rows]) - both
    alike = (both >= similarity * union - 1e-6) & maybe[np.ix_(rows, rows)]
    pairs, todo = [], set(range(len(rows)))
    while todo:
        front = [todo.pop()]
        while front:
            here = front.pop()
            for there in np.flatnonzero(alike[here]).tolist():
                if there in todo:
                    todo.remove(there)
                    front.append(there)
                    pairs.append((int(rows[here]), int(rows[there])))
    return pairs


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two sets share, as a product of 0/1 matrices, some columns at a time."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kept = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    shared = np.zeros_like(total)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    np.fill_diagonal(shared, 0)
    return (shared + total).astype(np.float64)


def _links(members: DataFrame, width: int, similarity: float) -> DataFrame:
    """(a, b) of nodes, from rows (key, node, text) sorted by ``key`` in each partition."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []

        def linked() -> Iterator[pa.RecordBatch]:
            if len(nodes) > 1 and (pairs := _similar_pairs(sets, similarity)):
                yield pa.RecordBatch.from_arrays([pa.array([nodes[p[k]] for p in pairs], pa.int64()) for k in range(2)], ["a", "b"])

        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                for own, node, found in zip(part.column("key").to_pylist(), part.column("node").to_pylist(), shingle_sets(texts, width), strict=True):
                    if own != key:
                        yield from linked()
                        key, nodes, sets = own, [], []
                    nodes.append(node)
                    sets.append(found)
        yield from linked()

    return members.mapInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Rows are linked if their sets of ``width``-word shingles have at least this
    Jaccard ``similarity``; ``component_id`` is the smallest id that a row
    reaches over links, and the row with that id is ``kept``.  Words are runs of
    anything but white space, A-Z count as a-z, and a text of fewer words is
    one shingle.  Null and empty texts have no shingles and no links.

    Ids must be integers.  Repeated rows stay, each with the same answer.  A row
    without an id is linked with exact copies only; if none of them has an id,
    its component is null and it is kept.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = _sketches(rows, width).checkpoint()
    classes = known.where("n_shingles > 0").groupBy("high", "low", "n_shingles").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    classes = classes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    families = _candidates(classes.where("id IS NOT NULL"), similarity).checkpoint()

    volumes = families.join(classes.select("node", "id", "n_shingles"), "node")
    parts = volumes.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meetings = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # A large family is dealt out over several tasks before it learns its number of blocks.
    dealt = join_spread(volumes, parts, "family", by="node", counted=families).select("node", "id", "family", block.alias("own"), meetings.alias("other"))
    key = F.concat_ws("-", "family", F.least("own", "other"), F.greatest("own", "other"))
    members = rows.join(dealt.select("node", "id", key.alias("key")), "id").select("key", "node", "text")
    links = _links(members.repartition("key").sortWithinPartitions("key"), width, similarity)
    groups = connected_components(links)

    ids = classes.select("node", "id")
    named = groups.join(ids, "node").join(ids.select(F.col("node").alias("component"), F.col("id").alias("other")), "component")
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    linked = groups.join(least, "component").select("node", "least")
    answers = classes.join(linked, "node", "left").select("high", "low", "n_shingles", F.coalesce("least", "id").alias("component_id"))
    found = known.drop("sketch").join(answers, ["high", "low", "n_shingles"], "left")
    component: Column = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all its columns.

    Of repeated rows one stays.  Rows without an id cannot be told apart; they
    take no part and stay.
    """
    named = docs.where(F.col(id_column).isNotNull())
    copies = near_copy_groups(named, id_column, text_column, width, similarity).where("NOT kept").select(id_column)
    return named.join(copies, id_column, "left_anti").dropDuplicates([id_column]).select(*docs.columns).union(docs.where(F.col(id_column).isNull()))
