"""One deterministic automaton over bytes for many regular expressions.

The rules' expressions are parsed into one nondeterministic automaton,
determinised by subset construction and minimised by partition refinement.
The result is a transition array over classes of bytes, so a text is scanned
once, whatever the number of rules.

Expressions may hold literals, escapes, classes, groups, ``|``, ``?``, ``*``,
``+`` and counted repeats.  The automaton searches: a match may start anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_LANE = 64  # bytes between the cuts of a stretch without settled places
SEPARATOR = 0xFF  # never part of UTF-8 text, so no rule can match across it


class _Builder:
    """Nondeterministic automaton: empty moves and moves on a set of bytes."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, node: tuple, start: int) -> int:
        """Attach ``node`` behind ``start``; its last state."""
        kind = node[0]
        if kind == "bytes":
            end = self.state()
            step = self.state()
            self.empty[start].append(step)
            self.moves[step] = (node[1], end)
            return end
        if kind == "all":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in node[1]:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.add(part, first)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        self.empty[start].append(end)
        for _ in range(most - least):
            start = self.add(part, start)
            self.empty[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class _Parser:
    def __init__(self, pattern: str, any_case: bool) -> None:
        self.rest = list(pattern)
        self.any_case = any_case

    def take(self) -> str:
        return self.rest.pop(0)

    def peek(self) -> str:
        return self.rest[0] if self.rest else ""

    def choice(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("any", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("all", parts)

    def atom(self) -> tuple:
        c = self.take()
        if c == "(":
            node = self.choice()
            self.take()
            return node
        if c == "[":
            return ("bytes", self.members())
        return ("bytes", self.cased({self.code(c)}))

    def code(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.take()
        return int(self.take() + self.take(), 16) if c == "x" else ord(c)

    def members(self) -> frozenset[int]:
        found: set[int] = set()
        while self.peek() != "]":
            low = self.code(self.take())
            if self.peek() == "-" and self.rest[1] != "]":
                self.take()
                found.update(range(low, self.code(self.take()) + 1))
            else:
                found.add(low)
        self.take()
        return self.cased(found)

    def cased(self, codes: set[int]) -> frozenset[int]:
        if self.any_case:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if chr(c).isascii() and chr(c).isalpha()}
        return frozenset(codes)

    def repeated(self, node: tuple) -> tuple:
        c = self.peek()
        if c not in ("?", "*", "+", "{"):
            return node
        self.take()
        if c != "{":
            return ("repeat", node, int(c == "+"), 1 if c == "?" else None)
        bounds = ""
        while self.peek() != "}":
            bounds += self.take()
        self.take()
        low, comma, high = bounds.partition(",")
        return ("repeat", node, int(low), int(high) if high else None if comma else int(low))


@dataclass(frozen=True)
class Automaton:
    """``moves[state * classes + byte_class[byte]]`` is the next state, times ``classes``.

    State 0 is the start; states from ``accepting`` on accept, and ``rules``
    gives the accepted rules of those as bits.  ``settled[a, b]`` says that the
    automaton is back in its start state after the bytes a and b, whatever came
    before: no match reaches across such a place.
    """

    byte_class: np.ndarray
    classes: int
    moves: np.ndarray
    accepting: int
    rules: np.ndarray
    settled: np.ndarray

    def events(self, text: np.ndarray, lanes: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Accepting positions of ``text``, their rule bits, and the places where it is settled.

        The text is cut into lanes that step through the transition array side
        by side.  Cuts are at settled places, where a lane starts in the start
        state.  Inside a stretch without any, such as encoded data, lanes first
        guess that, and those that really start in another state are run again.
        """
        kinds = self.byte_class[text]
        places = np.flatnonzero(self.settled[text[:-1], text[1:]]) + 2
        even = np.arange(1, lanes) * len(text) // lanes
        cuts = np.append(places, 2 * len(text))[np.searchsorted(places, even)]
        cuts = np.where(cuts - even > max(LEAST_LANE, len(text) // lanes), even // LEAST_LANE * LEAST_LANE, cuts)
        starts = np.unique(np.append(0, cuts[cuts < len(text)]))
        lengths = np.diff(np.append(starts, len(text)))
        guessed = ~np.isin(starts, np.append(0, places))
        leaving, hits = self._run(kinds, starts, lengths, np.zeros(len(starts), np.int32))
        if guessed.any():
            entry = self._entries(kinds, starts, lengths, guessed, leaving)
            wrong = np.flatnonzero(entry)
            hits = [(lane[keep], at[keep], bits[keep]) for lane, at, bits in hits for keep in [entry[lane] == 0]]
            hits += self._run(kinds, starts[wrong], lengths[wrong], entry[wrong])[1] if len(wrong) else []
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), places
        return np.concatenate([at for _, at, _ in hits]), np.concatenate([bits for _, _, bits in hits]), places

    def _entries(self, kinds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, guessed: np.ndarray, leaving: np.ndarray) -> np.ndarray:
        """The state in which each lane really starts; ``leaving`` are the ends of lanes begun in the start state.

        A state that one lane hands to the next often passes through many, so
        it is tried on all later guessed lanes at once.
        """
        ends, state, entry = {0: leaving}, 0, np.zeros(len(starts), np.int32)
        for lane, guess in enumerate(guessed.tolist()):
            state = state if guess else 0
            if state not in ends:
                later = lane + np.flatnonzero(guessed[lane:])
                ends[state] = np.zeros(len(starts), np.int32)
                ends[state][later] = self._run(kinds, starts[later], lengths[later], np.full(len(later), state, np.int32))[0]
            entry[lane] = state
            state = int(ends[state][lane])
        return entry

    def _run(self, kinds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """The state in which each lane ends, and (lane, position, rule bits) of what it accepts."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, state = starts[order], lengths[order], entry[order]
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        bound, hits = self.accepting * self.classes, []
        for step in range(lengths[0]):
            n = live[step]
            now = self.moves[state[:n] + kinds[starts[:n] + step]]
            state[:n] = now
            if now.max() >= bound:
                hit = np.flatnonzero(now >= bound)
                hits.append((order[hit], starts[hit] + step, self.rules[now[hit] // self.classes - self.accepting]))
        leaving = np.empty_like(state)
        leaving[order] = state
        return leaving, hits


def compile_rules(patterns: list[tuple[str, bool]]) -> Automaton:
    """The minimal automaton of up to 63 (expression, letters in any case) rules."""
    nfa = _Builder()
    start, ends = nfa.state(), {}
    for rule, (pattern, any_case) in enumerate(patterns):
        first = nfa.state()
        nfa.empty[start].append(first)
        ends[nfa.add(_Parser(pattern, any_case).choice(), first)] = 1 << rule

    # Bytes that no rule tells apart share a class; the separator is in none of the sets.
    sets = list({m[0] for m in nfa.moves if m})
    kinds: dict[tuple, int] = {}
    byte_class = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    classes = len(kinds)
    members = [{k for b in s for k in (int(byte_class[b]),)} for s in sets]
    of_set = dict(zip(sets, members, strict=True))

    home = nfa.closure({start})
    known, todo, moves = {home: 0}, [home], []
    while todo:
        here = todo.pop(0)
        targets: list[set[int]] = [set() for _ in range(classes)]
        for s in here:
            if nfa.moves[s]:
                for k in of_set[nfa.moves[s][0]]:
                    targets[k].add(nfa.moves[s][1])
        row = []
        for t in targets:
            there = nfa.closure(t) | home
            if there not in known:
                known[there] = len(known)
                todo.append(there)
            row.append(known[there])
        moves.append(row)
    table = np.array(moves, np.int32)
    accepts = np.array([sum(ends.get(s, 0) for s in states) for states in known], np.int64)

    # Partition refinement: split blocks until all members move alike.
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    pick = np.unique(block, return_index=True)[1]
    order = np.lexsort((pick, accepts[pick] > 0))  # the start first, accepting blocks last
    place = np.argsort(order)
    table, accepts = place[block[table[pick[order]]]].astype(np.int32), accepts[pick[order]]
    accepting = int((accepts == 0).sum())

    settled = np.zeros((classes, classes), bool)
    for k in range(classes):
        settled[k] = (table[np.unique(table[:, k])] == 0).all(axis=0)
    return Automaton(byte_class, classes, (table * classes).ravel(), accepting, accepts[accepting:], settled[np.ix_(byte_class, byte_class)])
