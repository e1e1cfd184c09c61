"""The operators over a folder of tables: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet``
and ``labels.parquet``.  Each job applies one operator to its whole table and
derives the columns of its report from the operator's result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import common_lines, decontaminate, filter_audit, licenses, near_copies, phrases, pieces, quality_model, quality_rules, secrets, wrappers


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the three base kinds, and all spans."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", _of_kind(k))).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, over four-word shingles, and whether it is the one to keep."""
    return near_copies.near_copy_groups(_table(spark, root, "documents"), width=4)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    judged = quality_rules.judge_quality(_table(spark, root, "documents"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"measures.{m}" for m in shown], F.col("failed").alias("base_failed"), "kept", "probability")


def license_digest(docs: DataFrame) -> DataFrame:
    """Licence labels of each row, with counts and places of the lasting phrases and the surest detection's weight."""
    lasting = F.filter("detections", lambda d: d["lasting"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(lasting, lambda d: d["start"])
    return licenses.find_licenses(docs).select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size(lasting).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(lasting).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of each document."""
    return license_digest(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """A learned quality score for each document; a quarter of the labels is held out by id, to measure it."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_model.fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    scores = quality_model.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return pieces.encode_checked(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page and its length."""
    texts = wrappers.extract_main_text(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses to lines that ten documents share, and a digest of what stays."""
    cleaned = common_lines.drop_common_lines(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def phrase_mining(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes per language, in every order of applying them."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
