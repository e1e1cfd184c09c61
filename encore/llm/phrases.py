"""Phrases whose words belong together, from exact counts of all word n-grams.

1. Texts are taken in slices.  Each slice lists its words once and keeps its
   texts as places in that list.
2. Only words that are frequent themselves can be part of a phrase.  They get
   numbers, which go back to every slice that holds them.
3. Each task counts its n-grams of numbers in counting quotient filters (see
   :mod:`encore.llm.counting_filter`), one per range of quotients.  Filters of
   one range are merged, in order, across all tasks.
4. Joins of the frequent n-grams with their own parts give the scores.

Nothing is held whole: a task sees a few slices, or the filters of a few ranges,
and there are more ranges where there is more text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.counting_filter import CountingFilter, added_up, gather, scatter
from encore.llm.slices import text_slices
from encore.plans.ranking import global_row_number
from encore.session import work_dir

LENGTHS = (2, 3, 4)
SLICE = 4 << 20  # bytes of text that share a list of words
HELD_GRAMS = 1 << 22  # n-grams that a task counts at once
RANGE_GRAMS = 1 << 20  # n-grams of one length, repeats included, for which a range is meant
CHUNK = 1 << 20  # words of a long text taken at once
BREAK = b"."
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)

SLICES = "slice long, lang string, total long, words array<struct<word string, n long>>, codes binary"
FILTERS = "lang string, length int, range long, size int, quotients binary, remainders binary, counts binary"


def encode_slice(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, how often each occurs, and the texts as word numbers from 1, with 0 for a break."""
    text = b"\n".join([b"", *texts]).lower().translate(PIECES)
    found = pa.array(text.replace(BREAK, b" . ").split(), pa.binary()).dictionary_encode()
    codes = found.indices.to_numpy()
    return found.dictionary[1:].cast(pa.string()), np.bincount(codes)[1:], codes


def _code_type(words: int) -> np.dtype:
    return np.dtype("<u2") if words < 1 << 16 else np.dtype("<u4")


def _slices(docs: DataFrame) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                by_lang = defaultdict(list)
                for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
                    by_lang[lang].append(text)
                for lang, own in by_lang.items():
                    words, counts, codes = encode_slice(own)
                    if len(words):
                        listed = pa.StructArray.from_arrays([words, pa.array(counts, pa.int64())], ["word", "n"])
                        row = [[next(number)], [lang], [int(counts.sum())], pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), listed), [codes.astype(_code_type(len(words))).tobytes()]]
                        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in row], ["slice", "lang", "total", "words", "codes"])

    return docs.mapInArrow(encode, SLICES)


def gram_bits(length: int, bits: int) -> tuple[int, int]:
    """Bits of the two halves that pack ``length`` word ids of ``bits`` bits."""
    return (length // 2 + length % 2) * bits, length // 2 * bits


def packed_grams(words: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``length`` ``words`` without a zero, as pairs of halves."""
    words, first = words.astype(np.uint64), length // 2 + length % 2
    starts = max(0, len(words) - length + 1)
    run, halves = np.ones(starts, bool), [np.zeros(starts, np.uint64), np.zeros(starts, np.uint64)]
    for k in range(length):
        word = words[k : k + starts]
        run &= word > 0
        halves[k >= first] = halves[k >= first] << np.uint64(bits) | word
    return halves[0][run], halves[1][run]


def unpacked_grams(left: np.ndarray, right: np.ndarray, length: int, bits: int) -> np.ndarray:
    """One row of word ids per pair of halves."""
    first, word = length // 2 + length % 2, np.uint64((1 << bits) - 1)
    places = [(left, first - 1 - k) for k in range(first)] + [(right, length - 1 - k) for k in range(first, length)]
    return np.stack([half >> np.uint64(bits * k) & word for half, k in places], axis=1).astype(np.int64)


def _counted(encoded: DataFrame, bits: int, range_bits: int) -> DataFrame:
    """Filters of the n-grams of all slices, from rows (lang, n_words, codes, numbers); a number is a word's place in its slice and its id."""

    def filters(held: dict[tuple, list]) -> Iterator[pa.RecordBatch]:
        for (lang, length), grams in held.items():
            halves = gram_bits(length, bits)
            rest = halves[0] - range_bits
            left, right, counts = added_up(*scatter(*map(np.concatenate, zip(*grams, strict=True)), halves))
            if len(left):
                ranges = (left >> np.uint64(rest)).astype(np.int64)
                inner = left & np.uint64((1 << rest) - 1)
                edges = np.r_[0, np.flatnonzero(np.diff(ranges)) + 1, len(left)]
                built = [CountingFilter.build(inner[a:b], right[a:b], counts[a:b], rest, halves[1]) for a, b in pairwise(edges)]
                stored = {c: pa.array([getattr(f, c) for f in built]) for c in ("quotients", "remainders", "counts")}
                columns = {"lang": pa.array([lang] * len(built)), "length": pa.array([length] * len(built), pa.int32()), "range": pa.array(ranges[edges[:-1]]), "size": pa.array([f.size for f in built], pa.int32()), **stored}
                yield pa.RecordBatch.from_pydict(columns)

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for k in range(len(batch)):
                lang, n_words, codes = (batch.column(c)[k].as_py() for c in ("lang", "n_words", "codes"))
                numbers = batch.column("numbers")[k].values.to_numpy()
                table = np.zeros(n_words + 1, np.uint64)
                table[(numbers >> 32) + 1] = numbers & 0xFFFFFFFF
                codes = np.frombuffer(codes, _code_type(n_words))
                for start in range(0, len(codes), CHUNK):
                    for length in LENGTHS:
                        grams = packed_grams(table[codes[start : start + CHUNK + length - 1]], length, bits)
                        held[lang, length].append(grams)
                        size += len(grams[0])
                    if size >= HELD_GRAMS:
                        yield from filters(held)
                        held, size = defaultdict(list), 0
        yield from filters(held)

    return encoded.mapInArrow(count_grams, FILTERS)


def _merged(filters: DataFrame, bits: int, range_bits: int, min_count: int) -> DataFrame:
    """(lang, phrase, a): n-grams found at least ``min_count`` times, from filters sorted by lang, length and range in each partition."""

    def frequent(key: tuple, held: list) -> Iterator[pa.RecordBatch]:
        lang, length, place = key
        halves = gram_bits(length, bits)
        inner, right, counts = added_up(*map(np.concatenate, zip(*held, strict=True)))
        often = counts >= min_count
        left = inner[often] | np.uint64(place << halves[0] - range_bits)
        words = unpacked_grams(*gather(left, right[often], halves), length, bits)
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * length, pa.int32()), pa.array(words.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), phrases, pa.array(counts[often])], ["lang", "phrase", "a"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size = None, [], 0
        for batch in batches:
            for k in range(len(batch)):
                *own, n, quotients, remainders, counts = (c[k].as_py() for c in batch.columns)
                if own != key:
                    if held:
                        yield from frequent(key, held)
                    key, held, size = own, [], 0
                halves = gram_bits(own[1], bits)
                held.append(CountingFilter(n, quotients, remainders, counts).entries(halves[0] - range_bits, halves[1]))
                size += n
                if size >= HELD_GRAMS:
                    held = [added_up(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0]) // 2
        if held:
            yield from frequent(key, held)

    return filters.mapInArrow(merge, "lang string, phrase array<long>, a long")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with l, r and score of their lowest-scoring cut."""
    counts = phrases.select("phrase", F.col("a").alias("f")).union(words.select(F.array("id"), "n"))
    parts = F.expr("flatten(transform(sequence(1, size(phrase) - 1), k -> array(struct(k, true AS first, slice(phrase, 1, k) AS part), struct(k, false AS first, slice(phrase, k + 1, size(phrase)) AS part))))")
    cuts = phrases.select(F.col("phrase").alias("whole"), "a", "lang", F.inline(parts)).join(counts, F.col("part") == F.col("phrase"))
    sides = cuts.groupBy("lang", "whole", "a", "k").agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + r)")
    lowest = sides.groupBy("lang", "whole", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def _own_phrases(phrases: DataFrame, scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")
    longer = phrases.where(F.size("phrase") > 2).select("a", F.explode(inner).alias("phrase")).groupBy("phrase").agg(F.max("a").alias("longer"))
    absorbed = longer.join(phrases, "phrase").where(F.col("longer") * 100 >= F.col("a") * percent).select("phrase")
    return scored.join(absorbed, "phrase", "left_anti")


def mine_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs of anything but spaces and tabs, A-Z as a-z; phrases are 2 to
    4 words in a row that no line break or one of ``.,;:!?`` parts.  ``a`` is how
    often a phrase occurs, with overlaps, and ``n`` counts all words of the
    language.  A phrase is cut in two where ``2,000,000 * a / (l + r)`` is lowest,
    with ``l`` and ``r`` the counts of the parts; that, rounded down, is its score.
    Phrases with ``absorbed_percent`` of their places inside one longer phrase go.

    Ties in score go by ``a``, then by the bytes of the phrase.  A null language is
    ``und``; null and empty texts have no words.  Repeated rows count each
    time.  Other columns are not looked at.  Up to 2**32 - 2 words may be frequent.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/phrases-{uuid4().hex}"
    rows = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    _slices(rows).write.option("compression", "zstd").parquet(folder)
    slices = spark.read.schema(SLICES).parquet(folder)

    listed = slices.select("slice", "lang", F.posexplode("words").alias("place", "w")).select("slice", "lang", "place", "w.word", "w.n")
    often = listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = global_row_number(often, [F.col("lang").asc(), F.col("word").asc()], "id").checkpoint()
    totals = slices.groupBy("lang").agg(F.sum("total").alias("n"))
    bits = max(1, words.count().bit_length())
    if bits > 32:
        raise ValueError("more than 2**32 - 2 frequent words; raise min_count")
    grams = (totals.agg(F.sum("n")).first()[0] or 0)
    range_bits = min(bits, max(0, (grams // RANGE_GRAMS).bit_length()))

    numbers = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("slice").agg(F.collect_list(F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("id"))).alias("numbers"))
    encoded = slices.select("slice", "lang", F.size("words").alias("n_words"), "codes").join(numbers, "slice").select("lang", "n_words", "codes", "numbers")
    filters = _counted(encoded, bits, range_bits).repartition(1 << range_bits, "lang", "length", "range").sortWithinPartitions("lang", "length", "range")
    phrases = _merged(filters, bits, range_bits, min_count).checkpoint()

    scored = _own_phrases(phrases, _scored(phrases, words), absorbed_percent).checkpoint()
    order = [F.col("score").desc(), F.col("a").desc()]
    # Scores are at most 1,000,000, so a language has few of them; those below the last one needed go before the phrases are ordered.
    better = F.sum("many").over(Window.partitionBy("lang").orderBy(F.col("score").desc())) - F.col("many")
    needed = scored.groupBy("lang", "score").agg(F.count("*").alias("many")).withColumn("better", better).where(F.col("better") < top)
    best = scored.join(needed, ["lang", "score"], "left_semi")
    tied = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelt = tied.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
    named = spelt.groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, F.col("text").asc()))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
