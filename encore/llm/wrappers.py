"""Extract the main text of web pages with a wrapper induced for each host.

Pages of one host come from few templates.  Similar page skeletons of a host form
a group, whose most common one is a template.  Every page's tree is aligned with
the nearest template by simple tree matching.  Containers with the same partner are one slot.  A text that nearly
all pages with a slot have there is boilerplate, inside an article as well as
beside it; all other text is content, long or short.  Left out are also slots
that are mostly links, unless an article or main element holds them, and parts
that say what they are (menus, adverts, comments and so on).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.slices import text_slices
from encore.session import work_dir

#: Elements whose inside is neither page text nor tags.
SILENT = "script|style|title|textarea|iframe"
#: Elements whose inside is no page text, but has tags; without an end tag they end with the container around them.
UNSEEN = frozenset("svg select button object noscript template".split())
#: Elements that give a page its structure.
CONTAINERS = frozenset("html head body div section article main nav header footer aside form ul ol dl table figure details dialog menu fieldset center".split())
#: Elements that run inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split())
#: Containers that are never content.
APART = frozenset("head nav header footer aside form menu dialog".split())
#: Words in a class or id that tell the same.
APART_NAMES = re.compile(
    r"(?:^|[-_.#])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|nav\w*|breadcrumbs?|footer|masthead|comments?|replies|respond|disqus|cookies?|consent|notices?|popup|modal|newsletter|subscribe|sharing|login|signup|toolbar|copyright)(?=$|[-_.#])"
)
#: Words that tell it outside articles, or alone, but may be part of what an article calls its sections: side-by-side, related-work.
VAGUE_NAMES = re.compile(r"(?:^|[-_.#])(?:banner|side|menu\w*|header|alert|share|social|related|widgets?|search)(?=$|[-_.#])")
WHOLE = ("article", "main")
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:title|style)\b[^>]*/>|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAME = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ALIKE = 0.9  # likeness of skeletons from one template
MOST_TEMPLATES = 16  # of a host; pages of rarer ones are aligned with the nearest of these
ARTICLE_CHARS = 60  # a shorter text may repeat on pages that say little else
FEWEST_PAGES = 3  # on fewer pages, equal text proves no template
CONSTANT = 0.9  # a text on this share of a slot's pages is boilerplate; single odd pages do not make it content


@dataclass
class Page:
    """Containers by number, 0 for the page itself, and blocks of text with their container in page order.

    ``apart`` and ``whole`` hold for all that lies in a container that is no content, or in an article or main element.
    """

    labels: list[str] = field(default_factory=lambda: ["page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])
    apart: list[bool] = field(default_factory=lambda: [False])
    whole: list[bool] = field(default_factory=lambda: [False])

    def own_texts(self) -> dict[int, str]:
        """The text right inside each container that is not apart."""
        own: dict[int, list[str]] = {}
        for node, text in self.blocks:
            if not self.apart[node]:
                own.setdefault(node, []).append(text)
        return {node: "\n".join(texts) for node, texts in own.items()}


def parse_page(html: str) -> Page:
    page, stack, pieces, links, last = Page(), [0], [], 0, 0
    unseen: list[str] = []  # open tags from the outermost unseen element on
    tags, opened = ["page"], Counter()  # each container's tag, and how many of a tag are on the stack

    def close_block() -> None:
        if pieces and (text := " ".join("".join(pieces).split())):
            page.blocks.append((stack[-1], text))
        pieces.clear()

    for m in TOKEN.finditer(html):
        if m.start() > last and not unseen:
            pieces.append(unescape(html[last : m.start()]))
            if links:
                page.linked[stack[-1]] += len(pieces[-1])
        last = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        if tag in INLINE:
            continue
        if unseen or tag in UNSEEN:
            if not m["end"]:
                if tag in UNSEEN | CONTAINERS and not m["rest"].endswith("/"):
                    unseen.append(tag)
                continue
            if tag in unseen:
                while unseen.pop() != tag:
                    pass
                continue
            if not opened[tag]:
                continue
            unseen.clear()
        close_block()
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            closed = "" if opened[tag] else tag
            while closed != tag:
                closed = tags[stack.pop()]
                opened[closed] -= 1
        else:
            if tag == "body" and opened["head"]:
                stack = [s for s in stack if tags[s] != "head"]
                opened["head"] = 0
            names = " ".join(a or b or c for _, a, b, c in NAME.findall(m["rest"]))
            page.parents.append(stack[-1])
            page.labels.append(".".join([tag, *re.sub(r"\d+", "0", names.lower()).split()]))
            page.linked.append(0)
            vague = page.whole[stack[-1]] and has_vague_name(page.labels[-1])
            page.apart.append(page.apart[stack[-1]] or is_apart(page.labels[-1]) and not vague)
            # Such a part of an article goes if it is mostly links or the same on other pages.
            page.whole.append(tag in WHOLE or page.whole[stack[-1]] and not vague)
            stack.append(len(tags))
            tags.append(tag)
            opened[tag] += 1
    if not unseen:
        pieces.append(unescape(html[last:]))
    close_block()
    return page


@lru_cache(maxsize=4096)
def is_apart(label: str) -> bool:
    """Whether a container says that it is no content."""
    tag, _, names = label.partition(".")
    return tag in APART or (tag not in (*WHOLE, "html", "body") and (APART_NAMES.search(names) or VAGUE_NAMES.search(names)) is not None)


@lru_cache(maxsize=4096)
def has_vague_name(label: str) -> bool:
    """Whether only a part of a name says that a container is no content."""
    tag, *names = label.split(".")
    sure = tag in APART or APART_NAMES.search(".".join(names)) or any(VAGUE_NAMES.fullmatch(n) for n in names)
    return not sure and VAGUE_NAMES.search(".".join(names)) is not None


def skeleton(page: Page) -> tuple[str, list[int]]:
    """The tree of containers, one line each (depth and label), and each container's line.

    Siblings that are built alike share their lines.  What lies inside a container that is apart has none.
    """
    children: list[list[int]] = [[] for _ in page.labels]
    for node in range(1, len(page.labels)):
        if not page.apart[page.parents[node]]:
            children[page.parents[node]].append(node)
    shape, shapes = [0] * len(page.labels), {}
    for node in range(len(page.labels) - 1, -1, -1):
        inner = dict.fromkeys(shape[c] for c in children[node])
        shape[node] = shapes.setdefault((page.labels[node], *inner), len(shapes))
    lines, place = [], [0] * len(page.labels)
    todo = [(0, 0, [0])]
    while todo:
        node, depth, alike = todo.pop()
        for twin in alike:
            place[twin] = len(lines)
        lines.append(f"{depth} {page.labels[node]}")
        groups: dict[int, list[int]] = {}
        for twin in alike:
            for c in children[twin]:
                groups.setdefault(shape[c], []).append(c)
        todo += [(g[0], depth + 1, g) for g in reversed(groups.values())]
    return "\n".join(lines), place


class Level:
    """The lines of one depth of a skeleton, with what siblings are compared by."""

    def __init__(self) -> None:
        self.nodes: list[int] = []
        self.labels: list[str] = []
        self.parents: list[int] = []  # places in the level above


    def settle(self, above: int, top: int) -> None:
        """Fix the rows of siblings once all lines are known: the ``above`` lines of the level above have one each."""
        starts = np.searchsorted(self.parents, np.arange(above + 1))
        self.starts = starts.tolist()
        self.filled = np.flatnonzero(np.diff(starts))  # lines with children
        self.first = starts[self.filled]
        self.last = starts[self.filled + 1] - 1
        self.base = np.array(self.parents) * top
        self.tags = np.array([_kind(x) for x in self.labels])
        self.names = np.array([_hash(x) for x in self.labels])

    def worth(self, label: str) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes ``label`` may match, and what that is worth."""
        able = (self.tags == _kind(label)).astype(np.int64)
        return able, able + (self.names == _hash(label))


@lru_cache(maxsize=4096)
def _kind(label: str) -> int:
    """Nodes of one kind may match: they have the same tag, and both or neither are content."""
    return _hash(label.partition(".")[0]) // 2 * 2 + is_apart(label)


def _levels(lines: list[str], top: int) -> list[Level]:
    levels: list[Level] = []
    for n, line in enumerate(lines):
        depth, _, label = line.partition(" ")
        if int(depth) == len(levels):
            levels.append(Level())
        level = levels[int(depth)]
        level.nodes.append(n)
        level.labels.append(label)
        level.parents.append(len(levels[int(depth) - 1].nodes) - 1 if int(depth) else 0)
    for depth, level in enumerate(levels):
        level.settle(len(levels[depth - 1].nodes) if depth else 1, top)
    return levels


@lru_cache(maxsize=256)
def match_trees(one: str, other: str) -> dict[int, int]:
    """Simple tree matching: lines of ``one`` with their partners in ``other``.

    Nodes match if their tags and parents do, in order.  Pairs with the same
    class and id count twice, so names that differ from page to page do not
    keep containers apart.  What is no content matches only its like.

    Each node of ``one`` is held against all nodes of its depth in ``other`` at
    once.  Only the steps of the best pairings are kept, two bits for each pair.
    """
    lines = one.split("\n")
    levels = _levels(other.split("\n"), 2 * len(lines) + 2)  # rows of siblings are kept apart by more than any score
    labels = [line.partition(" ")[2] for line in lines]
    children: list[list[int]] = [[] for _ in lines]
    # Per open node the best scores of its children so far, against each row of siblings up to each place.
    path: list[int] = []
    best: list[np.ndarray | None] = []
    steps: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def before(scores: np.ndarray, level: Level) -> np.ndarray:
        """The score one place earlier in each row."""
        shifted = np.empty_like(scores)
        shifted[1:] = scores[:-1]
        shifted[level.first] = level.base[level.first]
        return shifted

    def close() -> None:
        """Add the last open node to the scores of its parent."""
        node, inner = path.pop(), best.pop()
        depth = len(path)
        if not depth or depth >= len(levels):
            return
        level = levels[depth]
        able, score = level.worth(labels[node])
        if inner is not None:
            below = levels[depth + 1]
            score[below.filled] += able[below.filled] * (inner - below.base)[below.last]
        # Scores lie above the base of their row, so the greatest so far never comes from another row.
        old = level.base if best[-1] is None else best[-1]
        score += before(old, level)
        new = np.maximum.accumulate(np.maximum(old, score))
        steps[node] = np.packbits(new == old).tobytes(), np.packbits(new == before(new, level)).tobytes()
        best[-1] = new

    for node, line in enumerate(lines):
        depth = int(line.partition(" ")[0])
        while len(path) > depth:
            close()
        if path:
            children[path[-1]].append(node)
        path.append(node)
        best.append(None)
    while path:
        close()

    pairs, todo = {}, [(0, 0, 0)]
    while todo:
        a, b, depth = todo.pop()
        pairs[a] = levels[depth].nodes[b]
        if depth + 1 == len(levels):
            continue
        below = levels[depth + 1]
        start = below.starts[b]
        i, j = len(children[a]) - 1, below.starts[b + 1] - 1
        while i >= 0 and j >= start:
            skip, back = steps[children[a][i]]
            if skip[j >> 3] >> (7 - (j & 7)) & 1:
                i -= 1
            elif back[j >> 3] >> (7 - (j & 7)) & 1:
                j -= 1
            else:
                todo.append((children[a][i], j, depth + 1))
                i, j = i - 1, j - 1
    return pairs


@lru_cache(maxsize=4096)
def likeness(one: str, other: str) -> float:
    """How much of two skeletons matches, 0 to 1; partners with different names count half."""
    lines, lines2 = one.split("\n"), other.split("\n")
    return sum(2 if lines[a] == lines2[b] else 1 for a, b in match_trees(one, other).items()) / (len(lines) + len(lines2))


def pick_templates(shapes: Iterable[tuple[int, str]]) -> list[tuple[int, str]]:
    """The most common skeleton of each group of similar ones, with the group's count of pages, from (count, skeleton)."""
    groups: dict[str, int] = {}
    for count, lines in sorted(shapes, key=lambda s: (-s[0], s[1])):
        nearest = max(groups, key=lambda t: likeness(lines, t), default=None)
        if nearest is None or len(groups) < MOST_TEMPLATES and likeness(lines, nearest) < ALIKE:
            groups[lines] = count
        else:
            groups[nearest] += count
    return sorted(((n, t) for t, n in groups.items()), key=lambda s: (-s[0], s[1]))


@lru_cache(maxsize=4096)
def find_slots(lines: str, templates: tuple[str, ...]) -> list[int]:
    """The slot of each line of a skeleton: the nearest template and the line's partner there.

    A line without a partner has a negative slot, made from its label and the slot around it.
    """
    nearest = max(range(len(templates)), key=lambda k: likeness(lines, templates[k]))
    pairs = {a: (nearest << 32) + b for a, b in match_trees(lines, templates[nearest]).items()}
    slots: list[int] = []
    path: list[int] = []
    for n, line in enumerate(lines.split("\n")):
        depth, _, label = line.partition(" ")
        del path[int(depth) :]
        slots.append(pairs[n] if n in pairs else -1 - _hash(f"{path[-1]} {label}"))
        path.append(slots[-1])
    return slots


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


@dataclass
class Wrapper:
    """A host's templates, the hashes of its boilerplate (slot and text) and its slots that are mostly links."""

    templates: tuple[str, ...]
    constant: set[int]
    links: set[int]


def main_text(html: str, wrapper: Wrapper) -> str:
    """The text of a page without boilerplate, lists of links and parts that are apart."""
    page = parse_page(html)
    lines, place = skeleton(page)
    slots = find_slots(lines, wrapper.templates)
    kept = set()
    for node, text in page.own_texts().items():
        slot = slots[place[node]]
        if slot not in wrapper.links and _hash(f"{slot} {_hash(text)}") not in wrapper.constant:
            kept.add(node)
    return " ".join(text for node, text in page.blocks if node in kept)


def identity(texts: list[tuple[int, int]]) -> int:
    """What tells a page's article from others, from the hash and length of each text.

    Long texts that are most of a page are its article, whatever date or address
    stands beside them.  Without such texts every difference counts.
    """
    long = [t for t in texts if t[1] >= ARTICLE_CHARS]
    own = long if 2 * sum(n for _, n in long) > sum(n for _, n in texts) else texts
    return _hash(" ".join(str(t) for t, _ in own))


def _measure(pages: DataFrame) -> DataFrame:
    """(host, skeleton, page, texts): the page's :func:`identity`, and line, hash, length and linked length of each container's own text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("text", pa.int64()), ("length", pa.int64()), ("linked", pa.int64())]))
        for batch in batches:
            for part, texts in text_slices(batch, "html"):
                shapes, marks, measures = [], [], []
                for html in texts:
                    page = parse_page(html.decode())
                    lines, place = skeleton(page)
                    own = page.own_texts()
                    shapes.append(lines)
                    # In an article, links are part of the text.
                    measures.append([{"line": place[node], "text": _hash(text), "length": len(text), "linked": 0 if page.whole[node] else page.linked[node]} for node, text in own.items()])
                    marks.append(identity([(m["text"], m["length"]) for m in measures[-1]]))
                yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(shapes, pa.string()), pa.array(marks, pa.int64()), pa.array(measures, kind)], ["host", "skeleton", "page", "texts"])

    return pages.select("host", "html").mapInArrow(scan, "host string, skeleton string, page long, texts array<struct<line:int,text:long,length:long,linked:long>>")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, templates, constant, links): the parts of each host's :class:`Wrapper`."""
    measured = _measure(pages).checkpoint()
    shapes = measured.groupBy("host", "skeleton").count()

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, list[tuple[int, str]]] = {}
            for host, count, lines in zip(*(batch.column(c).to_pylist() for c in ("host", "count", "skeleton")), strict=True):
                hosts.setdefault(host, []).append((count, lines))
            found = [{"host": host, "count": count, "skeleton": lines} for host, own in hosts.items() for count, lines in pick_templates(own)]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("host", pa.string()), ("count", pa.int64()), ("skeleton", pa.string())]))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shapes in batch.column("shapes").to_pylist():
                first, *others = pick_templates((s["count"], s["skeleton"]) for s in shapes)
                found.append([first[1], *(lines for count, lines in others if count >= FEWEST_PAGES)])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.string()))], ["host", "templates"])

    # Groups are formed among the skeletons at hand first, so that few of a large host's meet in one task.
    gathered = shapes.mapInArrow(gather, "host string, count long, skeleton string").groupBy("host").agg(F.collect_list(F.struct("count", "skeleton")).alias("shapes"))
    templates = gathered.mapInArrow(settle, "host string, templates array<string>").checkpoint()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("host", pa.string()), ("slot", pa.int64()), ("text", pa.int64()), ("page", pa.int64()), ("first", pa.int64()), ("length", pa.int64()), ("linked", pa.int64())])
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                slots = find_slots(row["skeleton"], tuple(row["templates"]))
                own: dict[tuple[int, int], dict] = {}
                seen = set()
                for t in row["texts"]:
                    slot = slots[t["line"]]
                    one = own.setdefault((slot, t["text"]), {"host": row["host"], "slot": slot, "text": _hash(f"{slot} {t['text']}"), "page": row["page"], "first": int(slot not in seen), "length": 0, "linked": 0})
                    one["length"] += t["length"]
                    one["linked"] += t["linked"]
                    seen.add(slot)
                found += own.values()
            yield pa.RecordBatch.from_pylist(found, kind)

    aligned = measured.join(templates, "host").select("host", "skeleton", "templates", "page", "texts").mapInArrow(align, "host string, slot long, text long, page long, first long, length long, linked long")
    # One article under several addresses counts as one page: boilerplate stands beside different articles.
    sums = [F.sum(c).alias(c) for c in ("first", "length", "linked")]
    shown = aligned.groupBy("host", "slot", "text", "page").agg(*sums).checkpoint()
    texts = shown.groupBy("host", "slot", "text").agg(F.count("*").alias("pages"), *sums)
    sizes = shown.groupBy("host", "slot", "page").agg(F.sum("first").alias("first")).groupBy("host", "slot").agg(F.count("*").alias("of"))
    constant = texts.where(F.col("pages") >= FEWEST_PAGES).join(sizes, ["host", "slot"]).where(F.col("pages") >= CONSTANT * F.col("of")).select("host", "slot", "text")
    slots = texts.join(constant, ["host", "slot", "text"], "left_anti").groupBy("host", "slot").agg(*[F.sum(c).alias(c) for c in ("first", "length", "linked")])
    linked = 2 * F.col("linked") >= F.col("length")
    known = (F.col("slot") >= 0) | (F.col("first") >= FEWEST_PAGES)
    # Where a host has nothing but links, they are its text.
    links = slots.groupBy("host").agg(F.bool_or(~linked).alias("prose"), F.collect_list(F.when(linked & known, F.col("slot"))).alias("links")).where("prose").drop("prose")
    wrappers = templates.join(constant.groupBy("host").agg(F.collect_list("text").alias("constant")), "host", "left").join(links, "host", "left")
    # A plain table, so that Spark can split a large host's pages when they meet its wrapper.
    return wrappers.checkpoint()


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text) for every row; null html gives an empty text.

    Blocks are joined by one space, and white space inside them is one space.
    Repeated rows and null ids stay.  Pages without a URL are taken as one host.
    """
    work_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"), host.alias("host"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "html"):
                wrappers: dict[str, Wrapper] = {}
                found = []
                for k, (host, html) in enumerate(zip(part.column("host").to_pylist(), texts, strict=True)):
                    if host not in wrappers:
                        templates, constant, links = (part.column(c)[k].as_py() for c in ("templates", "constant", "links"))
                        wrappers[host] = Wrapper(tuple(templates), set(constant or ()), set(links or ()))
                    found.append(main_text(html.decode(), wrappers[host]))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(found, pa.string())], ["id", "url", "text"])

    wrapped = rows.join(induce_wrappers(rows), "host").select("id", "url", "html", "host", "templates", "constant", "links")
    return wrapped.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string").withColumnsRenamed({"id": id_column, "url": url_column})
