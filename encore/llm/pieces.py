"""Encode texts into subword pieces and decode them again.

The segmentation is the one with the greatest sum of piece log probabilities
(Viterbi).  Pieces lie in a double-array trie over UTF-8 bytes.  Characters
that no piece covers fall back to their bytes, so decoding gives back every
text exactly.

A text is led by a space, and spaces belong to the word behind them, as in
SentencePiece vocabularies.  If no piece runs across the start of a word, the
best segmentation of a text is that of its words one by one; each different
word is then segmented once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.slices import SLICE_BYTES, spread, text_slices

MARKER = "▁"  # how vocabularies write a space
WORDS = rb"\n| *[^ \n]+| +"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 400_000  # beyond these, words met earlier are forgotten


@dataclass(frozen=True)
class Trie:
    """Node ``n`` has child ``base[n] + byte`` if ``owner`` there is ``n``; ``piece`` is -1 or an id."""

    base: np.ndarray
    owner: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Double-array trie of ``pieces``, children placed at the first free fit."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for text, number in pieces.items():
        node = 0
        for b in text:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][b]
        ids[node] = number
    size = 2 * len(children) + 1024
    base, owner, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size + 1024)
    used[0] = 1
    first, todo = 1, [(0, 0)]
    while todo:
        node, place = todo.pop()
        piece[place] = ids[node]
        keys = sorted(children[node])
        if not keys:
            continue
        at, tries = used.find(0, max(first, keys[0] + 1)), 0
        while any(used[at - keys[0] + k] for k in keys[1:]):
            at, tries = used.find(0, at + 1), tries + 1
        if tries > 32:  # what lies before is nearly full
            first = at
        if at + 1024 > len(base):
            more = len(base)
            used += bytearray(more)
            base, owner, piece = np.append(base, np.zeros(more, np.int32)), np.append(owner, np.full(more, -1, np.int32)), np.append(piece, np.full(more, -1, np.int32))
        base[place] = at - keys[0]
        for k in keys:
            used[at - keys[0] + k] = 1
            owner[at - keys[0] + k] = place
            todo.append((children[node][k], at - keys[0] + k))
    # Room for a step with any byte from any node.
    return Trie(base, np.append(owner, np.full(256, -1, np.int32)), np.append(piece, np.full(256, -1, np.int32)))


class PieceModel:
    """Pieces with their log probabilities; a piece's id is its place in the list.

    Byte pieces are written ``<0x00>`` to ``<0xFF>`` and must all be there.
    Pieces with the score None (control symbols) are never produced.
    """

    def __init__(self, pieces: list[str], scores: list[float | None]) -> None:
        bytewise = {f"<0x{b:02X}>": b for b in range(256)}
        self.byte_ids = np.zeros(256, np.int32)
        texts: list[bytes] = []
        plain: dict[bytes, int] = {}
        for number, (piece, score) in enumerate(zip(pieces, scores, strict=True)):
            if piece in bytewise:
                self.byte_ids[bytewise[piece]] = number
                texts.append(bytes([bytewise[piece]]))
            elif score is None or not piece:
                texts.append(b"")
            else:
                texts.append(piece.replace(MARKER, " ").encode())
                plain.setdefault(texts[-1], number)
        if missing := set(bytewise) - set(pieces):
            raise ValueError(f"{len(missing)} byte pieces are missing")
        self.scores = np.array([0.0 if s is None else s for s in scores], np.float64)
        self.unknown = min([0.0, *(float(self.scores[n]) for n in plain.values())]) - UNKNOWN_PENALTY
        self.trie = build_trie(plain)
        self.longest = max(map(len, plain), default=1)
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_length = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.index: dict[bytes, int] = {}  # words met so far, and their segmentations
        self.known = np.zeros(0, np.int32), np.zeros(0, np.int64)
        across = re.compile(rb"[^ ] |[^\n]\n|\n[^\n]|\n\n", re.DOTALL)
        self.split = re.compile(rb".+" if any(across.search(p) for p in plain) else WORDS, re.DOTALL)

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words' best segmentations, one after the other, and how many each has."""
        text = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        stop = np.cumsum(length)
        begin = stop - length
        word_stop = np.repeat(stop, length)
        starts = np.flatnonzero((text & 0xC0) != 0x80)

        # All pieces that start at each character: one step down the trie for all places at once.
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        place, node = starts, np.zeros(len(starts), np.int32)
        for depth in range(self.longest):
            inside = place + depth < word_stop[place]
            place, node = place[inside], node[inside]
            if not len(place):
                break
            child = self.trie.base[node] + text[place + depth]
            fits = self.trie.owner[child] == node
            place, node = place[fits], child[fits]
            whole = self.trie.piece[node] >= 0
            found.append((place[whole], place[whole] + depth + 1, self.trie.piece[node[whole]]))
        after = np.append(starts, len(text))[1:]
        from_, to, ids = (np.concatenate([f[k] for f in found]) for k in range(3)) if found else (np.zeros(0, np.int64),) * 3
        single = np.zeros(len(text) + 1, bool)
        character_end = np.zeros(len(text) + 1, np.int64)
        character_end[starts] = after
        single[from_[to == character_end[from_]]] = True
        bare = ~single[starts]
        from_, to = np.append(from_, starts[bare]), np.append(to, after[bare])
        ids = np.append(ids, np.full(bare.sum(), -1))
        gain = np.where(ids < 0, self.unknown, self.scores[ids])

        # Best sums, over the words side by side, in the order of the pieces' starts inside their words.
        offset = from_ - np.repeat(begin, length)[from_]
        order = np.argsort(offset, kind="stable")
        from_, to, ids, gain = from_[order], to[order], ids[order], gain[order]
        bounds = np.flatnonzero(np.diff(offset[order], prepend=-1, append=offset.max() + 1 if len(offset) else 0))
        best, back = np.full(len(text) + 1, -np.inf), np.zeros(len(text) + 1, np.int64)
        start_of_word = np.zeros(len(text) + 1, bool)
        start_of_word[begin] = True
        # The end of a word is the start of the next, so sums are kept by the last byte.
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            a, b = from_[low:high], to[low:high] - 1
            total = np.where(start_of_word[a], 0.0, best[a - 1]) + gain[low:high]
            better = total > best[b]
            best[b[better]] = total[better]
            back[b[better]] = np.arange(low, high)[better]

        # Walk back from every word's end, all words at once.
        word, at, steps = np.arange(len(words)), stop - 1, []
        while len(word):
            edge = back[at]
            steps.append((word, edge))
            rest = from_[edge] > begin[word]
            word, at = word[rest], from_[edge[rest]] - 1
        word, edge = (np.concatenate([s[k] for s in steps]) for k in range(2)) if steps else (np.zeros(0, np.int64),) * 2
        order = np.argsort(from_[edge], kind="stable")
        word, edge = word[order], edge[order]
        number = ids[edge]
        width = np.where(number < 0, to[edge] - from_[edge], 1)
        out = np.repeat(number, width)
        unknown = np.repeat(number < 0, width)
        out[unknown] = self.byte_ids[text[spread(from_[edge], width)[unknown]]]
        return out.astype(np.int32), np.bincount(word, width, len(words)).astype(np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has; empty texts have none."""
        if len(self.index) > KNOWN_WORDS:
            self.index, self.known = {}, (np.zeros(0, np.int32), np.zeros(0, np.int64))
        before, known, split = len(self.index), self.index.setdefault, self.split.findall
        words = [[known(w, len(self.index)) for w in split(b" " + t)] if t else [] for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        if len(self.index) > before:
            new = self.segment(list(islice(self.index, before, None)))
            self.known = tuple(np.concatenate(k) for k in zip(self.known, new, strict=True))
        ids, widths = self.known
        flat = np.fromiter((w for own in words for w in own), np.int64, int(counts.sum()))
        per_word = widths[flat]
        ends = np.append(0, np.cumsum(per_word))[np.cumsum(np.append(0, counts))]
        return ids[spread((np.cumsum(widths) - widths)[flat], per_word)], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts of id runs as :meth:`encode` returns them."""
        lengths = self.text_length[ids]
        joined = self.text[spread(self.text_start[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(np.append(0, counts))].tolist()
        return [joined[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def load_pieces(path: str | None = None, file: str = "piece_bpe_32k.model") -> PieceModel:
    """The vocabulary of a SentencePiece model file, by default ``file`` in TOKENIZER_DIR.

    Unigram models carry log probabilities.  Models made by merging list their
    pieces by rank and score them 0, -1, -2...; there a piece of rank r takes
    the log probability of Zipf's law, 1 / (r + 10), normed over the pieces.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], file))
    numbers = range(model.get_piece_size())
    special = [model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n) for n in numbers]
    scores = np.array([model.get_score(n) for n in numbers])
    ranked = -scores[~np.array(special)]
    ranked = ranked[ranked < 1e8]
    if len(ranked) > 1 and (ranked == np.round(ranked)).all():
        weight = np.log(np.maximum(-scores, 0).clip(max=len(scores)) + 10)
        scores = -weight - np.log(np.exp(-weight[~np.array(special)]).sum())
    return PieceModel([model.id_to_piece(n) for n in numbers], [None if s else float(x) for s, x in zip(special, scores, strict=True)])


def encode_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None) -> DataFrame:
    """(id, pieces): the piece ids of every text; null and empty texts have an empty list.

    Rows are encoded one by one: repeated rows and null ids stay, other columns
    are left out.  ``path`` names the model file, which every executor must
    have; the default is the folder in TOKENIZER_DIR.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(path)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids, counts = model.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "pieces"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>").withColumnRenamed("id", id_column)


def encode_checked(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None) -> DataFrame:
    """(id, n_pieces, pieces, exact): as :func:`encode_pieces`, decoded again and compared in the same pass."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(path)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids, counts = model.encode(texts)
                exact = [a == b for a, b in zip(model.decode(ids, counts), texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), lists, pa.array(exact, pa.bool_())], ["id", "n_pieces", "pieces", "exact"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, n_pieces long, pieces array<int>, exact boolean").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, id_column: str = "doc_id", pieces_column: str = "pieces", path: str | None = None) -> DataFrame:
    """(id, text): the text of every list of piece ids; null and empty lists give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(path)
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                lists = part.column("pieces")
                counts = np.array([c or 0 for c in pa.compute.list_value_length(lists).to_pylist()], np.int64)
                texts = model.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)
