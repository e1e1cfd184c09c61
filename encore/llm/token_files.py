"""Count the tokens of each document in flat token files.

Such a file is one long array of token ids, with an end-of-document id behind
each document and no index.  Files are read in blocks, each searched at once
for the separator.  A prefix scan over the blocks' counts and last separators
then gives every document its number and its start, also where it began in an
earlier block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import work_dir

BLOCK_TOKENS = 1 << 21


def count_tokens(files: DataFrame, separator: int, dtype: str = "<u2", block: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens, ended) for each document of each file.

    ``files`` has the columns path (a path or URI that all executors can open)
    and length, in bytes.  Documents are numbered from 0; ``start`` counts
    tokens.  Two separators in a row enclose an empty document.  Tokens behind
    the last separator are a document that has not ``ended``.  A repeated path
    counts once; rows without a path, and empty files, have no documents.
    """
    spark, size = files.sparkSession, np.dtype(dtype).itemsize
    work_dir(spark)
    tokens = F.floor(F.col("length") / size)
    known = files.where("path IS NOT NULL").select("path", tokens.alias("tokens")).distinct().where("tokens > 0")
    blocks = known.select("path", "tokens", F.posexplode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block).cast("long"))).alias("block", "first"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as file:
                    data = file.read_at(min(block, row["tokens"] - row["first"]) * size, row["first"] * size)
                ends = np.flatnonzero(np.frombuffer(data, dtype) == separator) + row["first"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], pa.schema([("path", pa.string()), ("tokens", pa.int64()), ("block", pa.int32()), ("ends", pa.list_(pa.int64()))]))

    found = blocks.repartition("path", "block").mapInArrow(scan, "path string, tokens long, block int, ends array<long>").checkpoint()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    light = found.select("path", "tokens", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    stitched = light.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    inner = (
        found.join(stitched, ["path", "block"])
        .select("path", "number", "open", "ends", F.posexplode("ends").alias("k", "end"))
        .select("path", (F.col("number") + F.col("k")).alias("document"), start.alias("start"), "end")
        .select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    tails = light.groupBy("path").agg(F.sum("n").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"), F.first("tokens").alias("tokens"))
    return inner.union(tails.where("tokens > start").select("path", "document", "start", F.col("tokens") - F.col("start"), F.lit(False)))
