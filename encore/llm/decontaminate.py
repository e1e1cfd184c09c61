"""Find benchmark items inside training texts.

The items are the indexed side: an inverted index with BM25 weights, scaled so
that an item scores 1 against itself.  Every window of every text is a query.
Items lie in blocks, and each term has its greatest weight per block.  As in
block-max WAND, terms whose greatest weights together stay below the threshold
open no list: a block is looked at only if the other terms found in the window
lift it over, and its items are scored in full only then.

Items that pass are verified: enough of the word shingles of the question, and
of the answer, must occur in the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm.slices import spread, text_slices
from encore.llm.words import shingle_hashes, word_hashes
from encore.session import work_dir

#: Bytes that part words: ASCII without letters and digits.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
RETRIEVE = 0.5
OVERLAP = 0.5
SHINGLE = 5
BLOCK = 4
INDEX_BYTES = 16 << 20
SLICE = 1 << 20
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class ItemIndex:
    ids: list
    window: int  # in words; twice the longest item
    terms: np.ndarray  # hashes in order
    block_terms: list[np.ndarray]  # per block of items: positions in terms ...
    block_weights: list[np.ndarray]  # ... and a row of weights per item
    rest: np.ndarray  # per block: what the terms without a list add at most
    list_start: np.ndarray  # per term: its blocks ...
    list_length: np.ndarray
    list_block: np.ndarray
    list_weight: np.ndarray  # ... and greatest weights there
    parts: list[tuple[np.ndarray, np.ndarray]]  # shingles of question and answer


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer is the last line, or else the last sentence; a text that has one part is both."""
    parts = re.split(r"\n|(?<=[.!?])\s+", text.strip())
    lines = text.strip().rsplit("\n", 1)
    if len(lines) == 2 and lines[0].strip():
        return lines[0], lines[1]
    return (text.strip()[: -len(parts[-1])], parts[-1]) if len(parts) > 1 else (text, text)


@dataclass(frozen=True)
class Benchmark:
    """What scores depend on besides an item's own words: figures of all items, and how many hold each of the sorted ``terms``."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray
    held_by: np.ndarray


def index_items(items: list[tuple[object, str]], whole: Benchmark | None = None) -> ItemIndex:
    """Index of (id, text) items that have any word; they are all there are, or a part of a ``whole`` benchmark."""
    hashes, counts = word_hashes([t.encode() for _, t in items], BREAKS)
    words = np.split(hashes, np.cumsum(counts)[:-1]) if items else []
    held = [k for k, w in enumerate(words) if len(w)]
    items, words = [items[k] for k in held], [words[k] for k in held]
    if not items:
        return ItemIndex([], 0, np.zeros(0, np.uint64), [], [], *[np.zeros(0)] * 5, [])
    found = [np.unique(w, return_counts=True) for w in words]
    terms, held_by = np.unique(np.concatenate([t for t, _ in found]), return_counts=True)
    whole = whole or Benchmark(len(items), sum(map(len, words)) / len(words), max(map(len, words)), terms, held_by)
    held_by = whole.held_by[np.searchsorted(whole.terms, terms)]
    rarity = np.log(1 + (whole.items - held_by + 0.5) / (held_by + 0.5))
    item_terms, item_weights = [], []
    for (own, often), text in zip(found, words, strict=True):
        place = np.searchsorted(terms, own)
        weight = rarity[place] * often * (K1 + 1) / (often + K1 * (1 - B + B * len(text) / whole.mean))
        item_terms.append(place)
        item_weights.append(weight / weight.sum())
    rest, lists, block_terms, block_weights = [], [], [], []
    for low in range(0, len(items), BLOCK):
        held = item_terms[low : low + BLOCK]
        own = np.unique(np.concatenate(held))
        weights = np.zeros((len(held), len(own)))
        for row, place, weight in zip(weights, held, item_weights[low : low + BLOCK], strict=True):
            row[np.searchsorted(own, place)] = weight
        block_terms.append(own)
        block_weights.append(weights)
        order = np.argsort(rarity[own], kind="stable")  # the most common first
        greatest = weights.max(axis=0)[order]
        sums = np.cumsum(greatest)
        silent = int(np.searchsorted(sums, RETRIEVE / 2))
        rest.append(sums[silent - 1] if silent else 0.0)
        lists.append(np.column_stack([own[order[silent:]], np.full(len(own) - silent, low // BLOCK), greatest[silent:]]))
    table = np.concatenate(lists)
    table = table[np.argsort(table[:, 0], kind="stable")]
    length = np.bincount(table[:, 0].astype(np.int64), minlength=len(terms))
    parts = []
    for _, text in items:
        both, ends = word_hashes([p.encode() for p in question_and_answer(text)], BREAKS)
        parts.append((np.unique(shingle_hashes(both[: ends[0]], SHINGLE)), np.unique(shingle_hashes(both[ends[0] :], SHINGLE))))
    return ItemIndex([i for i, _ in items], 2 * whole.longest, terms, block_terms, block_weights, np.array(rest), np.cumsum(length) - length, length, table[:, 1].astype(np.int64), table[:, 2], parts)


def retrieve(index: ItemIndex, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], float]:
    """(text, item): best score of any window, for all items that reach RETRIEVE.

    Windows overlap by half, so each item that a text holds lies in one whole.
    """
    step, size = index.window // 2, len(index.terms)
    begins = np.cumsum(counts) - counts
    term = np.searchsorted(index.terms, words).clip(max=size - 1)
    known = np.flatnonzero(index.terms[term] == words)
    term, text = term[known], np.repeat(np.arange(len(counts)), counts)[known]
    first = (np.cumsum(counts // step + 1) - (counts // step + 1))[text]  # number of the text's first window
    half = (known - begins[text]) // step
    # Window n holds halves n and n + 1; window 0 of a text starts at its first word.
    window = np.concatenate([first + half, first + np.maximum(half - 1, 0)])
    keys = np.unique(window * size + np.concatenate([term, term]))
    window, term = keys // size, keys % size
    length = index.list_length[term]
    place = spread(index.list_start[term], length)
    pairs, where = np.unique(np.repeat(window, length) * len(index.rest) + index.list_block[place], return_inverse=True)
    lifted = np.bincount(where, index.list_weight[place], len(pairs)) + index.rest[pairs % len(index.rest)] >= RETRIEVE - 1e-9
    owner = np.repeat(np.arange(len(counts)), counts // step + 1)
    best: dict[tuple[int, int], float] = {}
    for at, block in zip(*np.divmod(pairs[lifted], len(index.rest)), strict=True):
        wanted = index.block_terms[block] + at * size
        here = keys[np.searchsorted(keys, wanted).clip(max=len(keys) - 1)] == wanted
        scores = index.block_weights[block] @ here
        for row in np.flatnonzero(scores >= RETRIEVE).tolist():
            pair = int(owner[at]), int(block) * BLOCK + row
            best[pair] = max(float(scores[row]), best.get(pair, 0.0))
    return best


def contained_items(index: ItemIndex, texts: list[bytes]) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of all verified items."""
    if not index.ids:
        return []
    words, counts = word_hashes(texts, BREAKS)
    if not len(words):
        return []
    begins, found = np.cumsum(counts) - counts, []
    sets: dict[tuple[int, int], np.ndarray] = {}
    for (text, item), score in sorted(retrieve(index, words, counts).items()):
        own = words[begins[text] : begins[text] + counts[text]]
        shares = []
        for part in index.parts[item]:
            # Parts shorter than a shingle are one run of all their words.
            width = SHINGLE if len(part) > 1 else 0
            for n in (width,) if width else range(1, SHINGLE + 1):
                if (text, n) not in sets:
                    sets[text, n] = shingle_hashes(own, n) if len(own) >= n else own[:0]
            near = [np.isin(part, sets[text, n]).mean() for n in ((width,) if width else range(1, SHINGLE + 1))] if len(part) else [1.0]
            shares.append(float(max(near)))
        if min(shares) >= OVERLAP:
            found.append((text, item, score, *shares))
    return found


def _terms(items: DataFrame) -> DataFrame:
    """(part, term, length): a row for each word of an item, and one without a term that has the item's length."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE):
                hashes, counts = word_hashes(texts, BREAKS)
                for part, words in zip(rows.column("part").to_pylist(), np.split(hashes, np.cumsum(counts)[:-1]), strict=True):
                    if len(words):
                        own = [*np.unique(words).astype(np.int64).tolist(), None]
                        yield pa.RecordBatch.from_arrays([pa.array([part] * len(own), pa.int64()), pa.array(own, pa.int64()), pa.array([len(words)] * len(own), pa.int64())], ["part", "term", "length"])

    return items.select("part", "text").mapInArrow(scan, "part long, term long, length long")


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold the benchmark; one, unless it is large.

    Scores do not depend on the blocks: each gets the figures of the whole
    benchmark, for its own words.
    """
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES + 1)
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    if parts > 1:
        work_dir(benchmark.sparkSession)
        terms = _terms(items).checkpoint()
        count, mean, longest = terms.where("term IS NULL").agg(F.count("*"), F.avg("length"), F.max("length")).first()
        held_by = terms.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("held_by"))
        own = terms.select("part", "term").distinct().join(held_by, "term").checkpoint()
    for part in range(parts):
        whole = None
        if parts > 1:
            found = own.where(F.col("part") == part).select("term", "held_by").toPandas()
            words = found["term"].to_numpy(np.int64).astype(np.uint64)
            order = np.argsort(words)
            whole = Benchmark(count, mean, longest, words[order], found["held_by"].to_numpy()[order])
        # Ordered, so that a recomputed block is the same.
        yield index_items([tuple(r) for r in items.where(F.col("part") == part).orderBy("id", "text").select("id", "text").collect()], whole)


def _scan(docs: DataFrame, index: ItemIndex, text_column: str, schema: str, answer: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text_column, SLICE):
                yield answer(shared.value, part, contained_items(shared.value, texts))

    return docs.mapInArrow(scan, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """(id, item, score, question_overlap, answer_overlap) for every item that a text holds.

    An item counts if its BM25 score against some window of the text is at
    least RETRIEVE of its score against itself, and OVERLAP of the five-word
    shingles of its question and of its answer occur in the text.  Null and
    empty texts hold nothing; repeated rows repeat their answers.  A benchmark
    beyond INDEX_BYTES is searched for in several passes.
    """
    ids = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_type = to_arrow_type(benchmark.schema[item_column].dataType)
    kinds = ids.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()

    def answer(index: ItemIndex, rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
        texts = rows.column("id").take(pa.array([f[0] for f in found], pa.int64()))
        items = pa.array([index.ids[f[1]] for f in found], item_type)
        return pa.RecordBatch.from_arrays([texts, items, *[pa.array([f[k] for f in found], pa.float64()) for k in (2, 3, 4)]], ["id", "item", "score", "question_overlap", "answer_overlap"])

    parts = [_scan(ids, index, "text", f"id {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double", answer) for index in _blocks(benchmark, item_column, "text")]
    return reduce(DataFrame.union, parts).withColumnsRenamed({"id": id_column, "item": item_column})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def answer(_: ItemIndex, rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
        clean = np.ones(rows.num_rows, bool)
        clean[[f[0] for f in found]] = False
        return rows.filter(pa.array(clean))

    return reduce(lambda rows, index: _scan(rows, index, text_column, rows.schema, answer), _blocks(benchmark, item_column, "text"), docs)
