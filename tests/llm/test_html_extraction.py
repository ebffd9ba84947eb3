"""Tests for HTML main-content extraction. All pages are synthetic."""

import html
import random
import re
from itertools import product

import pytest

from rollcall.llm import queries
from rollcall.llm.html_extraction import (
    BlockCosts,
    extract_content_blocks,
    extract_main_text,
)
from rollcall.llm.min_cut import find_source_side
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, read_table_rows

TITLE = "A title"
FIRST = generate_text(1, 60, 60)
SECOND = generate_text(2, 40, 40)
CHATTER = generate_text(3, 45, 45)
BODY = f"<p>{FIRST}</p><p>Short</p><p>{SECOND}</p>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<section id=comments><article><p>{CHATTER}</article><article><p>{CHATTER}</article></section></article>
        <aside><p>{CHATTER}</aside></main><form><p>Write to us.</p><button>Send</button></form><footer>{CHATTER}""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{CHATTER}</div><div class="wrap with-sidebar">
        <h1>{TITLE}</h1><div class="entry-content"><p>{FIRST}<div class="ad-slot">{CHATTER}</div><p>Short<p>{SECOND}
        </div><div class="comment"><div class="content"><p>{CHATTER * 5}</div></div></div>""",
    "nameless": f"""<div class=x1>{LINKS}</div><div class=x2>We use cookies.</div><div class=x3><div class=x4>
        <h1>{TITLE}</h1>{BODY}</div><div class=x5>{f"<div><a href=/u>Reader</a><p>{CHATTER}</div>" * 4}</div></div>
        <div class=x6>All rights reserved.</div>""",
    "flat": f"""<body><div>{LINKS}</div><div>We use cookies.</div><h1>{TITLE}</h1>{BODY}
        <div><div><p>{CHATTER}</div><div><p>{CHATTER}</div></div><div>All rights reserved.</div>""",
    "named wrapper": f"""<div id=content><div><h1>{TITLE}</h1>{BODY}</div><div><h3>More</h3><p>{CHATTER}</div></div>""",
    "own header": f"""<div class=main-header>Our site.</div><div class=post><header><h1>{TITLE}</h1></header>
        <div>{BODY}</div></div>""",
    "only divs": f"""<div>{LINKS}</div><div><div>{TITLE}</div><div>{FIRST}</div><div>Short</div><div>{SECOND}</div>
        </div><div>All rights reserved.</div>""",
    "split": f"""<div><h2>{TITLE}</h2></div><div class=k><p>{FIRST}</div><div class=z>Buy now!</div>
        <div class=k><p>Short<p>{SECOND}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}<tr><td colspan=2>All rights reserved.</table>""",
    "in a form": f"""<form id=page><div id=menu>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div></form>""",
    "sections": f"""<article><h1>{TITLE}</h1><div><p>{FIRST}</div><div><ul><li>Short</ul></div><div>{SECOND}</div>
        {LINKS}</article><div><p>{CHATTER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == [TITLE, FIRST, "Short", SECOND]


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]

        def cut_cost(sides):
            unary = sum(
                abs(terminal)
                for terminal, side in zip(terminals, sides)
                if side != (terminal > 0)
            )
            return unary + sum(
                capacity for a, b, capacity in edges if sides[a] != sides[b]
            ), sum(sides)

        assert tuple(find_source_side(terminals, edges)) == min(
            product([False, True], repeat=7), key=cut_cost
        )


def test_pairwise_costs_retain_block_rejected_by_classifier():
    page = f"<article><p>{FIRST}<p>See <a href=/r>the whole report</a><p>{SECOND}</article>"
    assert extract_content_blocks(page) == [FIRST, "See the whole report", SECOND]
    assert extract_content_blocks(page, BlockCosts(adjacency=0, kinship=0)) == [
        FIRST,
        SECOND,
    ]


def test_strips_markup_and_decodes_entities_once():
    page = f"""<!DOCTYPE html><title>Tab</title><ARTICLE><p title="a > b">one<b>two</b><br>3 &lt; 4 < 5 &amp;lt;&nbsp;
        &#x1F600;&#{"9" * 5_000};<script>var end = "</p></article>";</script><!-- <p>no --><span hidden>no
        <span>no</span>no</span><svg><text>no</text></svg><svg/> end<style>p {{}}</STYLE><p>last <a href="cut off"""
    assert extract_content_blocks(page) == ["onetwo 3 < 4 < 5 &lt; 😀� end", "last"]


def test_handles_random_malformed_html():
    rng = random.Random(1)
    tags = "p div a b li td tr html body main article h1 form svg script nav section br".split()
    parts = [
        fmt % tag for tag in tags for fmt in ("<%s>", "</%s>", "<%s href hidden>")
    ] + ["<", ">", '="', "<!--"]
    for _ in range(2_000):
        blocks = extract_content_blocks(
            "".join(rng.choices(parts + ["Some text. "] * 20, k=40))
        )
        assert all(block and block == block.strip() for block in blocks)


def test_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 20_000 + f"<p>{FIRST}"
    long_html = "<article>" + "<p>Word.</p><p><a href=/>Link</a> text." * 10_000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, nested_html, "old"),
        (2, nested_html, "old"),
        (3, long_html, ""),
    ]
    rows.append((4, f"<nav>{LINKS}", ""))
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, FIRST),
        (2, FIRST),
        (3, " ".join(["Word. Link text."] * 10_000)),
        (4, ""),
    ]
    assert_same_rows(extract_main_text(pages, separator=" "), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query(spark, datasets):
    def extract_article(markup):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(datasets["sample"], "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(queries.main_texts(spark, datasets["sample"]), expected)
