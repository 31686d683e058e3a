"""Tests for main-text extraction from synthetic HTML pages, some of which are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bytetally.llm.html_extraction import extract_main_text
from bytetally.llm.html_tree import parse, extract_text
from bytetally.llm.queries import page_main_texts
from bytetally.llm.tables import WEB_PAGES
from tests.compare import assert_same_rows
from tests.llm.corpus import table

FIRST_PARAGRAPH = (
    "The river rose overnight, flooded the meadow, and reached the mill by dawn."
)
SECOND_PARAGRAPH = "By noon, the miller said, the water had begun to fall again."
READER_COMMENT = (
    "I read this, and frankly, speaking as a reader, I must say, at length, that I disagree. "
    * 4
)
LINK_LIST_HTML = "".join(
    f'<li><a href="/{n}">Another story, with commas, and a long title {n}</a></li>'
    for n in range(9)
)
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": ("just\n words", "just words"),
    "only furniture": (
        f'<nav>{LINK_LIST_HTML}</nav><div class="ad">{FIRST_PARAGRAPH}</div><article></article><footer>{SECOND_PARAGRAPH}</footer>',
        "",
    ),
    "references": (
        "<p>a &amp;lt; b&#33; &#x1F4E6; caf&eacute; R&D</p>",
        "a &lt; b! \N{PACKAGE} café R&D",
    ),
    "endless references": (
        f"<p>&#{'9' * 5_000};&#{'0' * 5_000}33;</p>",
        "\N{REPLACEMENT CHARACTER}!",
    ),
    "inline and block": (
        "<div><p>un<b>break</b>able<br>line<p>next</div>",
        "unbreakable line next",
    ),
    "scripts": (
        f'<title>t</title><script>var p="</p><p>{READER_COMMENT}"</script><style>p{{}}</style><!-- c -->{STORY}',
        TOLD,
    ),
    "short article": (
        f'<div class="ad">{READER_COMMENT}</div><article><h1>Hi</h1><p>Yes.</p></article>',
        "Hi Yes.",
    ),
    "longer comments": (
        f'<div>{STORY}</div><div id="comments"><article><p>{READER_COMMENT}</p></article></div>',
        TOLD,
    ),
    "unnamed comments": (
        f"<div>{STORY}</div><div>{f'<div><b>Sam</b><p>{READER_COMMENT}</p></div>' * 3}</div>",
        TOLD,
    ),
    "only posts": (
        f"<ul>{f'<li><b>Sam</b><p>{FIRST_PARAGRAPH}</p>' * 2}</ul>",
        f"Sam {FIRST_PARAGRAPH} Sam {FIRST_PARAGRAPH}",
    ),
    "anchor of a heading": (
        f'<article>{STORY}<h2 id="related-work">Related</h2></article>',
        f"{TOLD} Related",
    ),
    "unnamed link list": (
        f"<div><ul>{LINK_LIST_HTML}</ul></div><div>{STORY}</div><div>Made by us</div>",
        TOLD,
    ),
    "furniture inside": (
        f"<article><header><h1>Flood</h1><p>By us</p></header><p>{FIRST_PARAGRAPH}</p><aside>{READER_COMMENT}</aside><form>Mail?</form>"
        f'<div class="shareBar">Share</div><p hidden>x</p><ul>{LINK_LIST_HTML}</ul><p>{SECOND_PARAGRAPH}</p></article>',
        f"Flood {TOLD}",
    ),
    "siblings": (
        f'<div><h1>Flood</h1><div class="part">{STORY * 3}</div><div>Buy now</div><div class="part">Fin.</div></div>',
        f"Flood {TOLD} {TOLD} {TOLD} Fin.",
    ),
    "sections": (
        f"<article><section><div>{STORY * 9}</div></section><div>Fin.</div></article>",
        f"{TOLD} " * 9 + "Fin.",
    ),
    "lists and tables": (
        f"<main>{STORY}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre></main>",
        f"{TOLD} a b c d e f",
    ),
    "links in prose": (
        f'<div><p>See <a href="/x">the whole report</a>.</p>{STORY}</div>',
        f"See the whole report. {TOLD}",
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINK_LIST_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<td>Buy now</table>",
        TOLD,
    ),
    "page in a form": (
        f'<form><div class="cookie-notice">OK?</div><div><h1>Flood</h1>{STORY}</div></form>',
        f"Flood {TOLD}",
    ),
    "paragraphs as divs": (
        f"<div><div>{TOLD} {TOLD}</div><div>Fin.</div><div>Buy now</div></div>",
        f"{TOLD} {TOLD} Fin.",
    ),
    "header of a post": (
        '<header><h1>Site</h1></header><div class="post-header"><h2>Flood</h2>By us</div>'
        f'<div class="post-body">{STORY}<h3 class="section-header">Later</h3></div>',
        f"Flood {TOLD} Later",
    ),
    "misleading class": (
        f'<header><h1>Site</h1></header><div class="comments-open"><h1>Hi</h1>{STORY}</div>',
        f"Hi {TOLD}",
    ),
    "layout class": (
        f'<div class="has-sidebar"><div>{STORY}</div><div class="sidebar">{READER_COMMENT}</div></div>',
        TOLD,
    ),
    "broken markup": (
        f"</div></b><![wrong[ x ]]><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i>",
        TOLD,
    ),
    "odd attributes": (
        f"<DIV title='a>b' CLASS = ad>{READER_COMMENT}</DIV><script src='x'/><p>1 < 2</p>{STORY}",
        f"1 < 2 {TOLD}",
    ),
    "endless tag": (STORY + "<a " * 50_000, TOLD),
    "very deep": ("<div>" * 20_000 + STORY, TOLD),
    "very long": (f"<article>{STORY * 10_000}</article>", " ".join([TOLD] * 10_000)),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list[tuple]:
    pages_df = table(
        spark,
        "name string, html string",
        [(name, page) for name, (page, _) in CASES.items()] + [("empty", "")],
    )
    return (
        extract_main_text(pages_df.withColumn("text", lit("replaced")))
        .select("name", "text")
        .collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert [text for case_name, text in extracted if case_name == name] == [
        CASES[name][1]
    ] * (2 if name == "empty" else 1)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> </table> <h1> </h2> <a> </br> x y".split()
        )
    )
)
def test_parser_preserves_text_order_in_malformed_html(tokens):
    assert extract_text([parse("".join(tokens))]).replace(" ", "") == "".join(
        filter(str.isalpha, tokens)
    )


def test_sample_main_text_matches_article_element(spark, sample_dir):
    def get_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = WEB_PAGES.read(spark, sample_dir).collect()
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_main_texts(spark, sample_dir), expected)
