"""Tests that full articles are extracted without boilerplate from many synthetic page layouts."""

from __future__ import annotations

import html
import math
import re

import pyarrow.parquet as pq
import pytest

from saldo.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_words,
    text,
    add_colliding_columns,
)
from tests.support import assert_rows, make_dataframe

HEADLINE = "The headline"
PARAGRAPHS = [text(random_words(n, count)) for n, count in enumerate([60, 1, 90, 40])]
ARTICLE = text([HEADLINE, *PARAGRAPHS])

H1 = f"<h1>{HEADLINE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Page number {n}</a>' for n in range(8))
    + "</ul>"
)
BLURB = text(random_words("blurb", 14))
COMMENTS = "".join(
    f"<div><p>{text(random_words(-n, 120))}</p></div>" for n in range(1, 5)
)
COMMENT_WITH_AUTHOR = f"<div><a href='/u'>A reader</a> <i>wrote</i><p>{BLURB}</p><a href='/r'>Reply</a></div>"
DIV_PARAGRAPHS = "".join(
    f"<div>{paragraph}<b></b><i></i><u></u></div>" for paragraph in PARAGRAPHS
)
SECTIONS = "".join(f"<section><p>{paragraph}</p></section>" for paragraph in PARAGRAPHS)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{H1}"
    f"</header>{BODY}<footer>Tags</footer></article></main><aside>{BLURB}</aside>",
    "named": f"<div id=cookieNotice>{BLURB}</div><div class='page has-sidebar'><div>{H1}{BODY}"
    f"</div><div class='sidebar'>{BLURB}</div><div id='comments'>{COMMENTS}</div></div>",
    "nameless": f"<div>{LINKS}</div><div>{BLURB} <a href='/ok'>Accept</a></div>"
    f"<div>{H1}{BODY}</div><div><h3>More</h3>{LINKS}</div><div>{BLURB}</div>",
    "long thread": f"<div>{LINKS}</div><div>{H1}{BODY}</div><div>{COMMENT_WITH_AUTHOR * 30}</div>",
    "a box per paragraph": f"<div>{LINKS}</div><div><h2>{HEADLINE}</h2>{DIV_PARAGRAPHS}</div><p>{BLURB}",
    "table": f"<table><tr><td>{LINKS}<td>{H1}{'<br><br>'.join(PARAGRAPHS)}<tr><td>{BLURB}</table>",
    "headline apart": f"<div>{LINKS}</div><div>{H1}<div>{BODY}</div></div><div>{BLURB}</div>",
    "sections": f"<div>{LINKS}</div><div>{H1}{SECTIONS}</div><div>{BLURB}</div>",
    "interrupted": f"<article>{H1}<div class=ad>{BLURB}</div>{LINKS}{BODY}<form>Mail <input>"
    f"<button>Go</button></form></article><section>{COMMENTS}</section>",
    "two boxes": f"<div>{LINKS}</div><div>{H1}<p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>{LINKS}"
    f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>",
    "inside a form": f"<form><div class=menu>{BLURB}</div><div>{H1}{BODY}</div></form>",
    "nested articles": f"<article>{H1}{BODY}<section><article>{COMMENTS}</article></section>",
    "roles": f"<div role=banner><h1>Site</h1></div><div role='main'><h2>{HEADLINE}</h2>{BODY}"
    f"<div role=dialog>{BLURB}</div></div><div>{COMMENTS * 6}</div>",
    "hidden boxes": f"<article>{H1}<div hidden class=x>{BLURB}</div>{BODY}"
    f"<div aria-hidden='true'>{BLURB}</div><div style='DISPLAY : none'>{BLURB}</div></article>",
    "names of states": f"<div class='with-sidebar'><div class='post comments-open tag-social'>"
    f"<h2>{HEADLINE}</h2>{BODY}</div><div class=sidebar>{BLURB}</div></div>",
    "header of a post": f"<header><h1>Site</h1>{LINKS}</header><div><header>{H1}</header>{BODY}",
    "named header": f"<div><div class=post-header>{H1}</div><div>{BODY}</div></div><p>{BLURB}",
    "header of the site": f"<div><header><h1>Site</h1></header><div><h2>{HEADLINE}</h2>{BODY}",
    "unsigned thread": f"<div>{H1}{BODY}</div><div>{COMMENTS}</div>",
    "linked advert": f"<div>{H1}<div><a href='/offer'>{BLURB}</a></div>{BODY}</div>",
    "lead": f"<div>{H1}<p>{PARAGRAPHS[0]}<div><p>{'<p>'.join(PARAGRAPHS[1:])}</div></div>{LINKS}",
    "bare": f"{H1}{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<head><title>Title</title><style>p{}</style><script>s="</p><p>x"</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a<B>b</b>\n\t c<br>d<p>e &lt;i&gt; &#x1F642;&amp &eacute;",
            "ab c d e <i> 🙂& é",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no --></span> it\'s</p>x</div>y',
            "1 < 2 it's x y",
        ),
        (
            "<p>see <a href=/x>this page</a>.<svg><path/><text>no</text></svg>",
            "see this page.",
        ),
        ("<p>cut off<script>never ends", "cut off"),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>a<p hidden>no<p style='display: none'>no<p>b", "a b"),
        ("<nav>only furniture</nav>", ""),
    ],
)
def test_parses_markup_like_a_browser(markup, expected):
    assert main_text(markup) == expected


def test_handles_deeply_nested_and_very_long_markup():
    assert main_text("<div><b>" * 30_000 + "deep" + "</i>" * 30_000) == "deep"
    assert main_text("<p>word" * 100_000) == text(["word"] * 100_000)
    assert main_text("a &#" + "9" * 5000 + ";" + '<a b="' * 100_000) == "a �"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(10, base)
    )
    assert composite_density(100, 4, 100, 2, 0.25) == 0


def test_extracts_articles_from_external_dataset(datasets):
    for page in pq.read_table(f"{datasets['medium']}/pages.parquet")[
        "html"
    ].to_pylist():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        assert main_text(page) == text(html.unescape(article).split())


def test_handles_edge_case_rows(spark):
    cases = [(1, None, ""), (2, "", ""), *[(None, LAYOUTS["bare"], ARTICLE)] * 2]
    pages_df = add_colliding_columns(
        make_dataframe(spark, "page_id long, html string", [case[:2] for case in cases])
    )
    assert_rows(extract_main_text(pages_df).select("page_id", "html", "text"), cases)
    assert_colliding_columns_preserved(extract_main_text(pages_df))
