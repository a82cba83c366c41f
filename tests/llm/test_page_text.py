"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from splitbook.llm import page_text
from splitbook.llm.page_text import Page, align

SCHEMA = "page_id long, url string, html string, text string, host string"


def sentence(seed, n=12):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(("ka", "lo", "mi", "ren", "tus"), k=3)) for _ in range(n))


def texts(spark, pages):
    rows = [(i, url, source, "t", "h") for i, (url, source) in enumerate(pages)]
    return [r["text"] for r in page_text.main_text(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_unnamed_templates_are_learned_from_the_hosts_pages(spark):
    def page(i):
        more = "<div>Tickets on sale now</div>" if i % 2 else ""
        return (
            f"<html><head><title>x</title></head><body><div>My site <a href=/>Home</a></div>{more}"
            f"<div><h1>{sentence(i, 4)}</h1><p>{sentence(100 + i)}<p>Subscribe to our letters<p>{sentence(200 + i)}</div>"
            f"<div>All rights reserved</div></body></html>"
        )

    found = texts(spark, [("https://A.example.com/%d" % i, page(i)) for i in range(12)] + [("https://b.example.com/", page(3))])
    for i in range(12):
        assert found[i] == "\n\n".join((sentence(i, 4), sentence(100 + i), sentence(200 + i)))
    assert "All rights reserved" in found[12]  # one page says nothing about its host's template


def test_marked_parts_are_left_out_and_articles_kept_whole(spark):
    source = """<!DOCTYPE html><html><head><script>var t="<body><p>";</script><style>p{}</style></head><body class="with-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></ul></nav><div class="cookie-notice">Cookies?</div>
    <main><article class="post"><header><h1>Title &amp; more</h1></header><p>One  <b>two</b><br>three&nbsp;four <a title="not hidden">link</a>
    <script>document.write("</p>")</script><ul><li>first<li>second</ul>loose text<p>a < b &lt;i&gt; &copy <!-- no > --> end
    <div class="ad">Buy</div><form><p>Mail<input></form><aside>See also</aside><p hidden>secret</p><p>Last</p></article>
    <section id="comments"><article class="comment"><p>Nice text!</p></article></section></main>
    <div id="sidebar"><p>Popular</p></div><footer>&copy; Site</footer></body></html>"""
    article = ["Title & more", "One two three four link", "first", "second", "loose text", "a < b <i> © end", "Last"]
    copies = [("http://x.example.org/1", source)] * 6  # copies of one article are no template
    assert texts(spark, copies) == ["\n\n".join(article)] * 6


@pytest.mark.parametrize("source", [None, "", "   ", "<p", "<!-- open", "<script>x", "<div></p></div></article>", "<head><title>t</title>"])
def test_pages_without_text(spark, source):
    assert texts(spark, [(None, source), ("no host", source)]) == ["", ""]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    long = "<article>" + "".join(f"<h2>{i}</h2><p>{sentence(i)}</p>" for i in range(5000)) + "</article>"
    found = texts(spark, [("http://d.example/", deep), ("http://d.example/", long), ("http://e.example/", "plain &am text&amp")])
    assert found[0] == "deep" and found[1].count("\n\n") == 9999 and found[2] == "plain &am text&"
    assert page_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_matches_as_many_nodes_as_any_other():
    def subtree_sizes(a, b, left, right):
        """The best match of two ordered trees, by trying every choice of children."""
        if left[a][0] != right[b][0]:
            return 0
        x = [i for i, n in enumerate(left) if n[1] == a]
        y = [i for i, n in enumerate(right) if n[1] == b]
        best = 0
        for k in range(min(len(x), len(y)) + 1):
            for p, q in itertools.product(itertools.combinations(x, k), itertools.combinations(y, k)):
                best = max(best, sum(subtree_sizes(i, j, left, right) for i, j in zip(p, q)))
        return 1 + best

    draw = random.Random(5)
    for _ in range(150):
        left, right = ([["page", -1]] + [[draw.choice("ab"), draw.randrange(i)] for i in range(1, draw.randint(2, 8))] for _ in "lr")
        matched = align(left, right)
        assert len(matched) == subtree_sizes(0, 0, left, right)
        assert len(set(matched.values())) == len(matched)
        assert all(left[a][0] == right[b][0] and (a == 0 or matched[left[a][1]] == right[b][1]) for a, b in matched.items())


def test_trees_do_not_grow_with_the_page():
    assert len(Page("<article>" + "<p>a</p><h2>b</h2>" * 9000).nodes) == 4
    assert len(Page("<div>a</div>" * 9000).nodes) <= page_text.PLAIN_POSITIONS + 2
