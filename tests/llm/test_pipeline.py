"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import corpus_pipeline
from encore.llm.decontaminate import find_contamination
from encore.llm.near_copies import near_copy_groups
from encore.llm.pieces import decode_pieces
from encore.llm.secrets import find_secrets


def test_pipeline(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    encoded = corpus_pipeline.run(spark, root)
    texts = decode_pieces(encoded).checkpoint()
    assert encoded.where("NOT exact").count() == 0
    assert 0.5 * spark.read.parquet(f"{root}/documents.parquet").count() < texts.count()
    assert near_copy_groups(texts).where("NOT kept").count() == 0
    assert find_contamination(texts, spark.read.parquet(f"{root}/benchmark.parquet")).count() == 0
    assert find_secrets(texts).where("size(spans) > 0").count() == 0
