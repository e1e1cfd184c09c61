"""Filter documents by rules that vote, weighed by how accurate they prove to be.

Each rule looks at one measure of a text and votes to keep it (1), to drop it
(-1) or abstains (0).  Nobody labels anything: expectation-maximisation over
the counts of vote patterns estimates how often each rule is right, and a text
is kept if the weighed votes make good quality more likely than not.

Everything that touches texts is built-in column functions.  The driver sees
only the counts of vote patterns, of which there are at most three to the
power of the number of rules, however many texts there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import work_dir

BLANKS = "[\\x20\\x09-\\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_ends", "n_different")
FEWEST_WORDS = 50


@dataclass(frozen=True)
class QualityRule:
    """Conditions over MEASURES, as SQL; if both hold, ``drop`` wins."""

    name: str
    keep: str
    drop: str


QUALITY_RULES: tuple[QualityRule, ...] = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    QualityRule("marks", "n_marks <= 0.3 * n_words", "n_marks > 0.4 * n_words"),
    QualityRule("repeats", "n_repeat_words <= 0.15 * n_words", "n_repeat_words > 0.4 * n_words"),
    QualityRule("lines", "n_lines > 2 AND n_dup_lines = 0", "n_lines >= 5 AND n_dup_lines > 0.3 * n_lines"),
    QualityRule("sentences", "n_ends BETWEEN 0.02 * n_words AND 0.3 * n_words", "n_words >= 20 AND n_ends < 0.005 * n_words"),
    QualityRule("word_length", "word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    QualityRule("vocabulary", "n_different > 0.4 * n_words", "n_words >= 20 AND n_different < 0.1 * n_words"),
)


def measure_texts(docs: DataFrame, text_column: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct of MEASURES; a null text counts as empty.

    Words are runs of anything but white space.  ``n_repeat_words`` counts the
    words that lie in a three-word window found twice or more in the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    count_of = lambda kinds: F.length(F.regexp_replace(text, f"[^{kinds}]+", ""))
    words, lines, windows, starts = (f"{into}_{k}" for k in ("words", "lines", "windows", "starts"))
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)])
    rows = docs.withColumns(
        {
            words: F.array_remove(F.split(text, BLANKS), ""),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
        }
    )
    # Windows sorted by content: a repeated one has an equal neighbour.
    rows = rows.withColumn(windows, F.when(F.size(words) > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(hashed(i).alias("h"), i.alias("i"))))))
    twin = lambda w, k: (w["h"] == F.get(windows, k)["h"])
    repeated = F.filter(windows, lambda w, k: F.coalesce(twin(w, k - 1), F.lit(False)) | F.coalesce(twin(w, k + 1), F.lit(False)))
    rows = rows.withColumn(starts, F.sort_array(F.transform(repeated, lambda w: w["i"])))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    measured = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_of("#*$%&|<>"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": count_of("A-Z"),
        "n_marks": count_of("!-/:-@\\[-`{-~"),
        "n_ends": F.size(F.filter(words, lambda w: w.rlike("[.!?…。]$"))),
        "n_different": F.size(F.array_distinct(words)),
    }
    return rows.withColumn(into, F.struct(*[measured[m].cast("bigint").alias(m) for m in MEASURES])).drop(words, lines, windows, starts)


def votes(rule: QualityRule, measures: str = "measures") -> Column:
    named = lambda condition: F.expr(f"transform(array({measures}), m -> {_over('m', condition)})[0]")
    return F.when(named(rule.drop), -1).when(named(rule.keep), 1).otherwise(0)


def _over(name: str, condition: str) -> str:
    return " ".join(f"{name}.{word}" if word in MEASURES else word for word in condition.split())


#: How often a rule is expected to drop, abstain and keep among good (True) and bad texts.
EXPECTED = {True: (0.001, 0.199, 0.8), False: (0.25, 0.15, 0.6)}
EXPECTED_TEXTS = 100  # so many texts of each kind the expected rates count for


@dataclass(frozen=True)
class VoteWeights:
    """Log odds of good quality: ``base`` plus, for each rule, the weight of its vote (drop, abstain, keep)."""

    base: float
    weights: tuple[tuple[float, float, float], ...]


def weigh_rules(patterns: list[tuple[tuple[int, ...], int]], size: int, rounds: int = 200) -> VoteWeights:
    """Expectation-maximisation over (votes of ``size`` rules, count) patterns.

    A rule's accuracy is how often it drops, abstains and keeps among good
    texts and among bad ones; rules are taken to err independently.  They do
    not quite: junk comes in kinds, each of which trips a few rules and passes
    the rest.  So the estimates start from EXPECTED rates, which count as much
    as EXPECTED_TEXTS texts and fade as there are more.
    """
    total = sum(n for _, n in patterns)
    good, rates = 0.85, {kind: [EXPECTED[kind]] * size for kind in (True, False)}
    weights = VoteWeights(0.0, ())
    for _ in range(rounds):
        pull = tuple(tuple(log(g / b) for g, b in zip(*r, strict=True)) for r in zip(rates[True], rates[False], strict=True))
        before, weights = weights, VoteWeights(log(good / (1 - good)), pull)
        if before.weights and max(abs(a - b) for x, y in zip(before.weights, pull, strict=True) for a, b in zip(x, y, strict=True)) < 1e-6:
            break
        if not patterns:
            break
        chance = [1 / (1 + exp(-weights.base - sum(w[v + 1] for v, w in zip(p, pull, strict=True)))) for p, _ in patterns]
        for kind, expected in EXPECTED.items():
            share = [n * (c if kind else 1 - c) for (_, n), c in zip(patterns, chance, strict=True)]
            seen = lambda k, v, share=share: sum(x for (p, _), x in zip(patterns, share, strict=True) if p[k] == v)
            rates[kind] = [tuple((EXPECTED_TEXTS * e + seen(k, v)) / (EXPECTED_TEXTS + sum(share)) for v, e in zip((-1, 0, 1), expected, strict=True)) for k in range(size)]
        good = (4 + sum(n * c for (_, n), c in zip(patterns, chance, strict=True))) / (5 + total)
    return weights


def learn_weights(measured: DataFrame, rules: tuple[QualityRule, ...] = QUALITY_RULES, measures: str = "measures") -> VoteWeights:
    """Weights of ``rules`` from how they vote over all rows of ``measured``."""
    names = [f"vote_{k}" for k in range(len(rules))]
    counted = measured.select(*[votes(r, measures).alias(n) for r, n in zip(rules, names, strict=True)]).groupBy(*names).count()
    return weigh_rules([(tuple(row[:-1]), row[-1]) for row in counted.orderBy(*names).collect()], len(rules))


def probability(weights: VoteWeights, rules: tuple[QualityRule, ...] = QUALITY_RULES, measures: str = "measures") -> Column:
    """Posterior probability of good quality."""
    odds = F.lit(weights.base)
    for rule, weight in zip(rules, weights.weights, strict=True):
        odds = odds + F.array(*map(F.lit, weight))[votes(rule, measures) + 1]
    return 1 / (1 + F.exp(-odds))


def hard_failure(measures: str = "measures") -> Column:
    """Too few words for a verdict, or more than half of them repeated."""
    m = F.col(measures)
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[QualityRule, ...] = QUALITY_RULES) -> DataFrame:
    """(id, measures, probability, failed, kept) for every row, repeated rows and null ids included.

    ``failed`` rows break a hard limit and are never kept; the others are kept
    if good quality is more likely than not.  An empty or null text fails.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = measure_texts(rows).select(F.col("id").alias(id_column), "measures").checkpoint()
    chance = probability(learn_weights(measured, rules), rules)
    return measured.select(id_column, "measures", chance.alias("probability"), hard_failure().alias("failed")).withColumn("kept", ~F.col("failed") & (F.col("probability") >= 0.5))


def keep_good(docs: DataFrame, text_column: str = "text", rules: tuple[QualityRule, ...] = QUALITY_RULES) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Null, empty and short texts go; of repeated rows all stay or none.  Rows are
    written to the shared folder with their measures, as the rules can only be
    weighed once all texts are measured.
    """
    own = "measures"
    while own in docs.columns or any(c.startswith(f"{own}_") for c in docs.columns):
        own += "_"
    folder = f"{work_dir(docs.sparkSession)}/measured-{uuid4().hex}"
    measure_texts(docs, text_column, own).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    chance = probability(learn_weights(measured, rules, own), rules, own)
    return measured.where(~hard_failure(own) & (chance >= 0.5)).drop(own)
