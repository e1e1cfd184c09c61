"""Learn document quality from labels by attention over passages.

A document is a bag of passages.  Each passage is encoded by how its kinds of
characters follow each other and how varied its words are.  A gated attention
layer, learned from labels of whole documents, weighs the passages; the
weighed representation gives the score (multiple-instance learning).

Fitting uses a bounded sample of labelled rows; scoring runs over everything.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.slices import text_slices
from encore.llm.words import word_hashes

PASSAGE_WORDS = 64
SAMPLE_ROWS = 4096
SAMPLE_BYTES = 1 << 28  # of text, which take about twice as much memory as features
SLICE = 1 << 20
HIDDEN, GATE = 24, 12

#: Kinds of bytes; all others are consonants.
KINDS = (b" \t\v\f\r", b"\n", b"aeiou", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"#*$%&", b"|<>", b"'\"()-", b"/\\@_=+~^`[]{}", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)), bytes([*range(9), *range(14, 32), 127]))
N_KINDS = len(KINDS) + 1
FEATURES = N_KINDS * N_KINDS + 2
_KIND = np.full(256, N_KINDS - 1, np.int64)
for _number, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _number


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all texts' passages, and how many passages each text has (one at least)."""
    words, counts = word_hashes(texts)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(per_text) - per_text
    text = np.repeat(np.arange(len(texts)), counts)
    passage = first[text] + (np.arange(len(words)) - (np.cumsum(counts) - counts)[text]) // PASSAGE_WORDS
    total = int(per_text.sum())

    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    kind = _KIND[data]
    word = kind > 1
    begins = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    # Bytes belong to the passage of the last word begun; those before a text's first word to its first passage.
    owner = np.zeros(len(data), np.int64)
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner[bounds[:-1]] = first
    owner[begins] = np.maximum(owner[begins], passage)
    owner = np.maximum.accumulate(owner)
    pair = np.delete((owner[:-1] * N_KINDS + kind[:-1]) * N_KINDS + kind[1:], bounds[:-1] - 1)  # without those across texts
    pairs = np.bincount(pair, minlength=total * N_KINDS * N_KINDS).reshape(total, -1)
    features = np.zeros((total, FEATURES), np.float32)
    features[:, :-2] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    size = np.bincount(passage, minlength=total)
    order = np.lexsort((words, passage))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(passage[order]) != 0)
    features[:, -2] = np.bincount(passage[order][new], minlength=total) / np.maximum(1, size)
    features[:, -1] = size / PASSAGE_WORDS
    return features, per_text


@dataclass
class AttentionModel:
    """Encoder ``w``, gated attention ``v``, ``u``, ``a`` and output ``c``; biases are their last rows."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int = 1) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shape = {"w": (FEATURES + 1, HIDDEN), "v": (HIDDEN + 1, GATE), "u": (HIDDEN + 1, GATE), "a": (GATE, 1), "c": (HIDDEN + 1, 1)}
        return AttentionModel({k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()})

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, one = self.weights, lambda m: np.column_stack([m, np.ones(len(m))])
        starts, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        x = one(x)
        h = np.tanh(x @ w["w"])
        tan, gate = np.tanh(one(h) @ w["v"]), 1 / (1 + np.exp(-(one(h) @ w["u"])))
        pull = ((tan * gate) @ w["a"])[:, 0]
        share = np.exp(pull - np.maximum.reduceat(pull, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(one(z) @ w["c"])[:, 0]))
        return {"x": x, "h": h, "tan": tan, "gate": gate, "share": share, "z": z, "score": score, "bag": bag, "starts": starts}

    def gradient(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighed mean logarithmic loss."""
        f, w = self.forward(x, counts), self.weights
        one = lambda m: np.column_stack([m, np.ones(len(m))])
        off = ((f["score"] - y) * weight / weight.sum())[:, None]
        dz = (off @ w["c"][:-1].T)[f["bag"]]
        dshare = (dz * f["h"]).sum(axis=1)
        dpull = f["share"] * (dshare - np.add.reduceat(f["share"] * dshare, f["starts"])[f["bag"]])
        both = dpull[:, None] * w["a"].T
        dv, du = both * f["gate"] * (1 - f["tan"] ** 2), both * f["tan"] * f["gate"] * (1 - f["gate"])
        dh = f["share"][:, None] * dz + dv @ w["v"][:-1].T + du @ w["u"][:-1].T
        h = one(f["h"])
        return {"w": f["x"].T @ (dh * (1 - f["h"] ** 2)), "v": h.T @ dv, "u": h.T @ du, "a": (f["tan"] * f["gate"]).T @ dpull[:, None], "c": one(f["z"]).T @ off}


def train(bags: list[np.ndarray], y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 1) -> AttentionModel:
    """Adam over mini-batches of bags; both labels weigh the same in total."""
    model, rng = AttentionModel.fresh(seed), np.random.default_rng(seed)
    weight = np.where(y == 1, 0.5 / max(1e-9, y.mean()), 0.5 / max(1e-9, 1 - y.mean()))
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for low in range(0, len(order), batch):
            own = order[low : low + batch]
            slope = model.gradient(np.concatenate([bags[k] for k in own]), np.array([len(bags[k]) for k in own]), y[own], weight[own])
            step += 1
            for k, g in slope.items():
                g = g + decay * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def within(sizes: list[tuple], volume: int) -> list[tuple]:
    """(id, label) of the (id, label, size) rows that fit into ``volume``, taken in order."""
    taken = []
    for key, label, size in sizes:
        if size <= volume:
            volume -= size
            taken.append((key, label))
    return taken


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", rows: int = SAMPLE_ROWS, volume: int = SAMPLE_BYTES) -> AttentionModel:
    """A model from at most ``rows`` labelled documents with at most ``volume`` bytes of text, chosen by a hash of the id.

    All passages of a sampled text are used.  A text that would take the sample
    beyond ``volume`` is left out whole, so both bounds hold on the driver.
    Rows without a label or an id are no examples.  Without any example the
    model is untrained and its scores say nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sizes = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"))
    taken = within(sizes.orderBy(F.xxhash64("id"), "id").collect(), volume)
    sample = docs.sparkSession.createDataFrame(taken, sizes.drop("size").schema)
    texts = texts.join(F.broadcast(sample), "id").select("id", "label", "text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in text_slices(batch, "text", SLICE):
                features, counts = encode_passages(own)
                bags = [b.astype(np.float16).tobytes() for b in np.split(features, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(bags, pa.binary())], ["id", "label", "bag"])

    found = sorted(map(tuple, texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, label int, bag binary").collect()))
    if not found:
        return AttentionModel.fresh()
    return train([np.frombuffer(b, np.float16).reshape(-1, FEATURES) for _, _, b in found], np.array([y for _, y, _ in found], float))


def score_quality(docs: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row, 0 to 1; null and empty texts are one passage without words."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.forward(*encode_passages(texts))["score"])], ["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
