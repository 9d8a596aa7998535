"""Test that main text extraction recovers synthetic articles exactly from various HTML layouts."""

from __future__ import annotations

import html
import math
import re
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.main_text import (
    NodeStats,
    composite_density,
    extract_main_text,
    with_main_text,
)
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import data_dir, make_df, collect_sorted

MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
BLURB = "We keep a few facts about your visit so that we can serve you better."
COMMENT = f'<div><a href="/u">Ana</a><p>{BLURB} {BLURB}</p></div>'

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        <p>By Ana</p></header><section>{first}</section><aside>{blurb}</aside><section>{second}</section>
        <footer>{blurb}</footer></article><section id="comments">{comments}</section></main><footer>{blurb}""",
    "named": """<div class="page has-sidebar"><div id="cookieBanner">{blurb}</div><div class="post"><h1>{title}</h1>
        <div class="body">{first}<div class="ad-slot">{blurb}</div>{second}<div class="share">{menu}</div></div></div>
        <div class="sidebar"><p>{blurb}</p></div><div><h3>12 comments</h3>{comments}</div></div>""",
    "nameless": """<div>{menu}</div><div>{blurb}</div><div><div><h1>{title}</h1>{first}{second}{menu}</div>
        <div><h4>More</h4>{menu}<p>{blurb}</p></div></div><div>{blurb} <a href="/">Home</a></div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{first}{second}
        <tr><td>&copy; Site</table>""",
    "in a form": """<form action="/"><div>{menu}</div><div><h1>{title}</h1>{first}<form><p>{blurb}</p></form>
        <p hidden>{blurb}</p>{second}<button>More</button></div></form>""",
    "in parts": """<div>{menu}</div><div><h1>{title}</h1><div class="part">{first}</div><div>{menu}</div>
        <div class="part">{second}</div></div><div>{menu}</div>""",
    "in divisions": """<div>{menu}</div><div><h2>{title}</h2>{divisions}</div><div>{blurb}{menu}</div>""",
    "long thread": """<div class="a">{menu}</div><div class="b"><div class="c"><h1>{title}</h1>{first}
        <div class="d">{blurb} <a href="/">Buy</a></div>{second}</div><div class="e">{comments}</div></div>""",
    "long sidebar": """<div><div><h1>{title}</h1></div><div>{first}{second}</div></div>
        <div>{first}{second}{second}</div><p>{blurb}</p>""",
    "misleading names": """<div id="header"><h1>Site</h1>{menu}</div><div class="sidebar-left">
        <div class="post comments-open"><div class="post-header"><h1>{title}</h1><span>By Ana</span></div>
        <div class="post-body">{first}{second}</div></div><div id="comments">{comments}</div></div>""",
    "form without a headline": "<form><div>{menu}</div><div><h2>{title}</h2>{first}{second}</div></form>",
    "headline above": """<div>{menu}</div><main><h1>{title}</h1><article>{first}{second}</article>
        <section><h2>Related stories</h2><article><p>{blurb}</p></article></section></main>""",
    "bare": "<h1>{title}</h1>{first}{second}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    rng = Random(1)
    for _ in range(40):
        title, *paragraphs = [
            generate_text(rng, 5),
            *(generate_text(rng, rng.randint(5, 120)) for _ in range(6)),
        ]
        first, second = (
            "".join(f"<p>{text}</p>" for text in half)
            for half in (paragraphs[:3], paragraphs[3:])
        )
        divs = "".join(f"<div>{text}</div>" for text in paragraphs)
        parts = {"title": title, "first": first, "second": second, "divisions": divs}
        body = LAYOUTS[layout].format(
            **parts, menu=MENU, blurb=BLURB, comments=COMMENT * 40
        )
        page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{body}"
        assert extract_main_text(page).split("\n") == [title, *paragraphs]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;f</p>", "a bc d e f"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy 1 < 2</p>",
            "<p> &amp; é🙂 © 1 < 2",
        ),
        (
            '<P title="a>b">x<script>"</p><p>y"</SCRIPT>z<!-- <p>no --><p><b>open<p>next',
            "xz\nopen\nnext",
        ),
        ("before<ul><li>one<li>two</ul>after</span></div>", "before\none\ntwo\nafter"),
        (
            '<p>see <a href="/">this long link text</a></p><p>x',
            "see this long link text\nx",
        ),
        ("<p>w<span hidden>x</span><svg><text>y</svg>z", "wz"),
        ("one<br>\n<br>two<br>three<br>four", "one\ntwo three four"),
        ("<p>same</p><p>same</p><p> </p>", "same\nsame"),
    ],
)
def test_converts_article_markup_to_text(markup, text):
    assert extract_main_text(f"<nav>{MENU}</nav><article>{markup}</article>") == text


def test_composite_density_matches_formula_and_penalizes_links():
    body = NodeStats(chars=1000, link_chars=200)
    node = NodeStats(chars=300, link_chars=30, tags=6, links=2)
    base = math.log(300 / 270 * 30 + 200 / 1000 * 300 + math.e)
    assert composite_density(node, body) == pytest.approx(
        300 / 6 * math.log(300 / 30 * 6 / 2, base)
    )
    assert (
        composite_density(NodeStats(chars=300, link_chars=300, tags=6, links=6), body)
        == 0
    )


def test_fuzzed_markup_yields_normalized_text():
    rng = Random(1)
    fragments = [
        "<",
        ">",
        "</",
        "<!--",
        "'",
        '="',
        "a",
        " ",
        "&#",
        "9" * 70,
        "<p>",
        "<div",
        "<a href>",
        "</p>",
        "<td>",
    ]
    fragments += [
        "<article>",
        "<h1>",
        "<header>",
        "<script>",
        "<svg>",
        "</div>",
        " hidden",
        "<nav>",
        "<main>",
    ]
    for _ in range(5000):
        text = extract_main_text("".join(rng.choices(fragments, k=rng.randrange(25))))
        assert text == "\n".join(
            filter(None, (" ".join(line.split()) for line in text.split("\n")))
        )


def test_handles_null_empty_nested_long_and_duplicate_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + "<p>line" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, nested_html),
        (5, long_html),
        (5, long_html),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "page_id BIGINT, html STRING, text STRING", rows)
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "deep"),
        *[(5, "\n".join(["line"] * 20_000))] * 2,
    ]
    assert collect_sorted(with_main_text(pages_df), "page_id", "text") == expected
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_blocks_from_all_sample_pages(spark):
    input_dir, expected = data_dir("sf0.1"), []
    for page_id, url, page in collect_sorted(
        queries.read_table(spark, input_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, input_dir)) == expected
