"""Find credentials in texts, and cut them out.

All rules are compiled into one automaton (:mod:`encore.llm.automaton`), which
reads every byte once.  Where it accepts, the rule's own expression gives the
exact span inside the stretch that the automaton marks off, so the expressions
run over a few stretches, not over the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.automaton import SEPARATOR, compile_rules
from encore.llm.slices import text_slices


@dataclass(frozen=True)
class SecretRule:
    """``detect`` is what the automaton looks for; ``span`` finds the spans, leftmost first.

    A span counts if its group ``group`` has at least ``least`` characters.
    Every span that counts must contain a match of ``detect``.  Long counted
    tails belong into ``least``: each one that the automaton has to count
    multiplies its states.
    """

    kind: str
    detect: str
    span: str
    least: int = 0
    group: int = 0
    any_case: bool = False


_KEYWORDS = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: In order of rank where spans start together.
SECRET_RULES: tuple[SecretRule, ...] = (
    SecretRule("assign", _KEYWORDS + "[A-Za-z0-9+/_.=-]{6,}", _KEYWORDS + "([A-Za-z0-9+/_.=-]+)", 6, 2, any_case=True),
    SecretRule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}", "[0-9a-f]+", 24),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository", "gh[opsu]_[A-Za-z0-9]", "gh[opsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat", "xox[abprs]-[A-Za-z0-9]", "xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("maps", "AIza[A-Za-z0-9_-]", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("payment", "[rs]k_live_[A-Za-z0-9]", "[rs]k_live_[A-Za-z0-9]+", 24),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@cache
def _compiled(rules: tuple[SecretRule, ...]):
    spans = [re.compile(r.span.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]
    automaton, whole = (compile_rules([(pattern, r.any_case) for pattern, r in zip(patterns, rules, strict=True)]) for patterns in ([r.detect for r in rules], [r.span for r in rules]))
    # A stretch may only end where no rule's span goes on, even if its detection is over.
    return replace(automaton, settled=automaton.settled & whole.settled), spans


def secret_spans(texts: list[bytes], rules: tuple[SecretRule, ...] = SECRET_RULES) -> dict[int, list[tuple[int, int, int]]]:
    """Byte spans (start, rule number, end) of each text that has any, in order."""
    automaton, expressions = _compiled(rules)
    joined = bytes([SEPARATOR]).join([*texts, b""])
    if not joined:
        return {}
    at, bits, places = automaton.events(np.frombuffer(joined, np.uint8))
    if not len(at):
        return {}
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    # A match lies in one text, between two settled places.
    row = np.searchsorted(begins, at, "right") - 1
    place = np.searchsorted(places, at, "right")
    low = np.maximum(np.append(0, places)[place], begins[row])
    high = np.minimum(np.append(places, len(joined))[place], begins[row + 1] - 1)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for rule, expression in enumerate(expressions):
        own = (bits >> rule & 1) > 0
        for k, first, last in sorted(set(zip(row[own].tolist(), low[own].tolist(), high[own].tolist(), strict=True))):
            for m in expression.finditer(joined, first, last):
                if m.end(rules[rule].group) - m.start(rules[rule].group) >= rules[rule].least:
                    found.setdefault(k, []).append((m.start() - int(begins[k]), rule, m.end() - int(begins[k])))
    return {row: sorted(spans) for row, spans in found.items()}


def _characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Starts and ends of ``spans`` counted in code points."""
    marks, last, count = {}, 0, 0
    for place in sorted({p for s, _, e in spans for p in (s, e)}):
        count += len(text[last:place].decode())
        marks[place], last = count, place
    return [(marks[s], marks[e]) for s, _, e in spans]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """(id, spans): every row's secrets, by start and then by rank of the rule.

    Offsets count code points; the end is exclusive.  A null or empty text has
    an empty list.  Rows are looked at one by one: repeated rows stay, null ids
    stay, and other columns are left out, whatever their names.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                found = secret_spans(texts, rules)
                spans = [[] for _ in texts]
                for row, own in found.items():
                    spans[row] = [{"kind": rules[k].kind, "start": a, "end": b} for (_, k, _), (a, b) in zip(own, _characters(texts[row], own), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}").withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """The same rows with every secret replaced by its kind in brackets.

    Overlapping secrets are cut out together, under the first one's kind.  Null
    texts stay null and all other columns stay as they are.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text_column)
            for part, texts in text_slices(batch, text_column):
                for row, spans in secret_spans(texts, rules).items():
                    pieces, last = [], 0
                    for start, rule, end in spans:
                        if start >= last:
                            pieces += [texts[row][last:start], f"[{rules[rule].kind}]".encode()]
                        last = max(last, end)
                    texts[row] = b"".join([*pieces, texts[row][last:]])
                empty = part.column(column).is_null().to_pylist()
                new = pa.array([None if e else t for e, t in zip(empty, texts, strict=True)], pa.binary()).cast(batch.schema.field(column).type)
                yield pa.RecordBatch.from_arrays([new if k == column else c for k, c in enumerate(part.columns)], schema=batch.schema)

    return docs.mapInArrow(cut, docs.schema)
