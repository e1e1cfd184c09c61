"""Turn raw documents into encoded training text.

Texts of poor quality go first, then near copies, then what holds benchmark
items; secrets are cut out of the rest, and what remains is encoded.  Each
stage takes (spark, docs, root) and returns the rows for the next one; ``root``
is the folder of the input tables.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontaminate import drop_contaminated
from encore.llm.near_copies import drop_near_copies
from encore.llm.pieces import encode_checked
from encore.llm.quality_rules import keep_good
from encore.llm.secrets import redact_secrets
from encore.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by their kinds."""
    return redact_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_checked(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    folder = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
