"""Rendering of small pages, and how packed ids and differencing behave at their limits."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.llm import balanced_shards, packed_ids
from bazaar.llm.page_text import extract_text, page_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<p>one <b>two</b>\n three<p>four<br>five", "one two three\n\nfour\nfive"),
        ("<head><title>t</title></head><style>.ad, #x {display:none}</style><div class=ad>no</div><i id=x>no</i><div hidden>no</div>yes", "yes"),
        ("<head><title>t</title><p>text", "text"),
        ("<head><head><meta name=a><title>t</title>\n text <b>too</b>", "text too"),
        ("<style>@media print { .a, nav {display:none} } @media (max-width: 600px) {.b {display:none}} .c {display:none}</style>"
         "<nav>n</nav><p class=a>a<p class=b>b<p class=c>c", "n\n\na\n\nb"),
        ("<style>@import 'x'; @media screen and (min-width:40em) {.a{color:red;display:none}} @media not print {.b{display:none}}</style>"
         "<p class=a>a<p class=b>b<p>c", "c"),
        ("<table><tr><td>a</td>note</tr></table>", "note\na"),
        ("<table><tr><td>a</td><form><td>b</td></form><td>c</td></tr></table>", "a  b  c"),
        ("<table><tr><td>a<table><tr><td>b</table><td>c</table>", "a  c\nb"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>n<tr><td>longer name<td>10</table>", "Name         n\nlonger name  10"),
        ("<pre>a\n  b</pre>&lt;c&gt;<script>if (a < b) {}</script>", "a\n  b\n\n<c>"),
        ("<form>Say <textarea>what you like</textarea> <svg><title>t</title><text>drawn</text></svg></form>", "Say what you like drawn"),
        ("<table><tr><th colspan=2>Both<th>c<tr><td>aaaa<td>b<td>cc</table>", "Both     c\naaaa  b  cc"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("</div><td>loose</p>", "loose"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_page(html, text):
    assert page_text(html) == text


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<p>x"), (2, None)], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "x", 2: None}
    assert extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 59, 1023, 1024, 1025, 5000])
def test_packed_words_round_trip(size):
    numbers = np.random.default_rng(size)
    ids = numbers.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) >> numbers.integers(0, 64, size).astype(np.uint64)
    assert (packed_ids.unpack(*packed_ids.pack(ids), size) == ids).all()


def test_differencing_balances_uneven_sizes():
    sizes = np.random.default_rng(3).integers(1, 10_000, 500)
    loads = np.zeros((500, 6), np.int64)
    loads[:, 0] = sizes
    totals = np.bincount(balanced_shards.difference(loads)[:, 0], sizes, 6)
    assert totals.max() - totals.min() < 10


def test_one_long_cell_does_not_widen_every_row():
    html = "<table>" + "<tr><td>a<td>b" * 2000 + "<tr><td>" + "long " * 4000 + "<td>c</table>"
    text = page_text(html)
    assert len(text) < 4 * len(html) + 80 * 2001 and text.endswith("long  c")
