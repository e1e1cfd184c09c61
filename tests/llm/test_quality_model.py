"""Passage attention: gradients against differences, and accuracy on documents held out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from encore.llm import quality_model
from encore.llm.jobs import quality_scores
from encore.llm.quality_model import FEATURES, AttentionModel, encode_passages, score_quality, within


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    counts, y, weight = np.array([1, 4, 2]), np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])
    x, model = rng.random((7, FEATURES)), AttentionModel.fresh(5)

    def loss():
        p = model.forward(x, counts)["score"]
        return -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / weight.sum()

    for name, slope in model.gradient(x, counts, y, weight).items():
        for place in [(0, 0), (slope.shape[0] - 1, slope.shape[1] - 1), (slope.shape[0] // 2, slope.shape[1] // 2)]:
            model.weights[name][place] += 1e-5
            above = loss()
            model.weights[name][place] -= 2e-5
            below = loss()
            model.weights[name][place] += 1e-5
            assert abs((above - below) / 2e-5 - slope[place]) < 1e-6


def test_passages_do_not_depend_on_neighbours():
    texts = [b"", b"  a b", "é word ".encode() * 200, b"\n\n", b"one"]
    together, counts = encode_passages(texts)
    assert counts.tolist() == [1, 1, 7, 1, 1]
    alone = np.concatenate([encode_passages([t])[0] for t in texts])
    assert np.allclose(together, alone)


def test_accuracy_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = scores.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect()
    assert min(r[1] for r in right) > 0.9


def test_long_texts_are_learned_whole(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "train", lambda bags, y: sorted(map(len, bags)))
    docs = spark.createDataFrame([(1, "word " * 6400), (2, "one")], "doc_id long, text string")
    assert quality_model.fit_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")) == [1, 100]


def test_rows_without_text_or_id(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "a", 0.5), (2, "", 0.5), (2, "", 0.5)], "doc_id long, text string, score double")
    got = score_quality(docs, AttentionModel.fresh()).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.where("false"), AttentionModel.fresh()).count() == 0


def test_sample_keeps_within_its_volume():
    assert within([(1, 0, 5), (2, 1, 9), (3, 1, 4), (4, 0, 0)], 9) == [(1, 0), (3, 1), (4, 0)]
