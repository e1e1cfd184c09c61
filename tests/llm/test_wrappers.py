"""Main text of pages built around known articles.  All pages are made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from html import unescape

from encore.llm.wrappers import extract_main_text, match_trees, parse_page, skeleton


def test_tree_matching_finds_most_pairs():
    one = skeleton(parse_page("<body><nav></nav><div class=a><ul></ul></div><div class=b></div></body>"))[0]
    other = skeleton(parse_page("<body><div class=x></div><div class=a><p>t</p><ul></ul></div><footer></footer></body>"))[0]
    names = lambda text, n: text.split("\n")[n].split(" ")[1]
    assert sorted(names(one, a) for a, b in match_trees(one, other).items() if names(one, a) == names(other, b)) == ["body", "div.a", "page", "ul"]


def test_unseen_elements_end_in_time():
    text = lambda html: " ".join(t for _, t in parse_page(html).blocks)
    assert text("<p>one</p><svg/><p>two three</p>") == "one two three"
    assert text("<p>one<svg class='x'><title/><g><a>no</a></g></svg>s <svg><svg/>no</svg>two") == "ones two"
    for tag in ("button", "select", "object"):
        assert text(f"<div>one<{tag}>no<div>no</div>no</div><p>two") == "one two"
        assert text(f"<div>one <{tag}>no</{tag}>two</div>") == "one two"


def test_deep_containers_close_only_themselves(spark):
    nest = lambda inner: "<div>" * 70 + inner + "</div>" * 70
    page = f"<body><div><article>one {nest('two <nav>menu</nav><div class=comments>no</div>')} three</article></div></body>"
    got = extract_main_text(spark.createDataFrame([(1, "https://a.example/", page)], "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["one two three"]


def test_articles_without_what_surrounds_them(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["river", "&amp;", "h&ouml;he", "a&nbsp;b", "stone,", "light"])
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = lambda text: " ".join(unescape(text).split())
    rows, want = [], {}
    for i in range(60):
        parts = [prose(rng.randint(1, 40)) for _ in range(4)]
        blocks = f"<h1>{parts[0]}</h1>\n<p>{parts[1]}<br>{parts[2]} <b>x</b>y<p>{parts[3]}"
        # The second host names nothing: there only variation tells text from template.
        if i % 2:
            body = f"<div id=k1>Welcome to our site, please take your time</div><div id=k2>{blocks}</div><div id=k3>All about stones since 1999</div>"
        else:
            body = f"<nav><ul><li><a href=/>{prose(3)}</a></ul></nav><article>{blocks}<div class='comments'>{prose(9)}</div><form>{prose(2)}</form></article><aside>{prose(5)}</aside>"
        rows.append((i, f"https://host{i % 2}.example/{i}", f"<html><head><title>t</title><style>p{{}}</style></head><body><script>var t='</p>';</script><!-- <p>no -->{body}</body></html>", "x"))
        want[i] = clean(f"{parts[0]} {parts[1]} {parts[2]} xy {parts[3]}")
    rows += [(100, None, None, "x"), (101, "https://host0.example/", "", "x"), (102, None, "<div>" * 3000 + "deep", "x"), (103, "https://one.example/", "<p>only < text", "x")]
    want |= {100: "", 101: "", 102: "deep", 103: "only < text"}
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert {r.page_id: r.text for r in got} == want


def test_short_slots_beside_the_body_stay(spark):
    page = "<body><div class=top>Stones and more</div><div class=title>Title {0}</div><div class=lead>Lead {0}</div><div class=text>{1}</div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i, f"body {i} " * 50)) for i in range(5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i} Lead {i} " + f"body {i} " * 49 + f"body {i}" for i in range(5)}


def test_repeated_notices_inside_articles_go(spark):
    page = "<body><article><h1>Title {0}</h1><div>Stones are heavy</div><div>text {0}</div><ul><li><a href=/>source {0}</a></ul></article><div>More on {0}</div></body>"
    rows = [(i, "https://a.example/", page.format(i)) for i in range(5)]
    # Copies of one page show no boilerplate.
    rows += [(i, "https://b.example/", page.format(9)) for i in range(5, 9)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"Title {i} text {i} source {i} More on {i}" for i in range(5)} | {i: "Title 9 Stones are heavy text 9 source 9 More on 9" for i in range(5, 9)}
    assert {r.page_id: r.text for r in got} == want


def test_one_article_under_several_addresses_stays(spark):
    page = "<body><div class=date>Seen on day {0}</div><div class=text>{1}</div><div class=end>Thank you for reading</div></body>"
    story = lambda k: f"A story of {k} stones in a river that nobody had ever counted before. " * 3
    rows = [(i, "https://a.example/", page.format(i, story(0))) for i in range(3)]
    rows += [(10 + i, "https://b.example/", page.format(i, story(min(i, 5)))) for i in range(60)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"Seen on day {i} {story(0)}Thank you for reading" for i in range(3)}
    want |= {10 + i: f"Seen on day {i} {story(min(i, 5)).strip()}" for i in range(60)}
    assert {r.page_id: r.text for r in got} == want


def test_sections_of_an_article_keep_their_text(spark):
    inner = "<div class=side-by-side>pair {0}</div><section id=related-work>work {0}</section><div class=related>no {0}</div><div class=share-buttons>Share this</div><div class=related-posts><a href=/>post {0}</a></div>"
    rows = [(i, "https://a.example/", f"<body><article>text {i}{inner.format(i)}</article><div class=side-by-side>no {i}</div></body>") for i in range(6)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {i} pair {i} work {i}" for i in range(6)}


def test_many_unlike_siblings_are_matched_in_bounded_memory():
    page = lambda k: skeleton(parse_page("<body>" + "".join(f"<div class={'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}{'efghijklmn'[i // 1000]}>x</div>" for i in range(k, 5000 + k)) + "</body>"))[0]
    one, other = page(0), page(100)
    tracemalloc.start()
    pairs = match_trees(one, other)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == 4902 and peak < 100 << 20


def test_long_lists_are_matched_like_short_ones():
    """Entries with names of their own have partners on another page, however many there are."""
    name = lambda i: str(i).translate(str.maketrans("0123456789", "abcdefghij"))
    page = lambda kind, n: skeleton(parse_page("<body>" + "".join(f"<div class={kind}{name(i)}>x</div>" for i in range(n)) + "</body>"))[0]
    for n in (50, 1500):
        assert match_trees(page("x", n), page("y", n)) == {i: i for i in range(n + 2)}


def test_pages_of_two_templates_and_names_of_their_own(spark):
    slug = lambda i: "abcdefghijklmnopqrst"[i] * 5
    kinds = (
        "<body><article><p>text {0}</article></body>",
        "<body><div class=intro>Letters from readers</div><div class='post x{0}'>letter {0}</div></body>",
        "<body><div id=post-{0}><div id={1}>story {0}</div><div id={1}-end>Thank you for reading</div></div></body>",
    )
    rows = [(100 * host + i, f"https://host{host}.example/{i}", kinds[kind].format(i, slug(i))) for host, kind, n in ((0, 0, 12), (1, 2, 12)) for i in range(n)]
    rows += [(50 + i, f"https://host0.example/{i}", kinds[1].format(i)) for i in range(5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"text {i}" for i in range(12)} | {50 + i: f"letter {i}" for i in range(5)} | {100 + i: f"story {i}" for i in range(12)}
    assert {r.page_id: r.text for r in got} == want


def test_whole_articles_of_all_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    want = {}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", r.html or "", re.DOTALL)
        want[r.page_id] = " ".join(unescape(re.sub("<b>|</b>", "", re.sub("<(?!/?b>)[^>]*>", " ", article[1]))).split()) if article else ""
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == want


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
