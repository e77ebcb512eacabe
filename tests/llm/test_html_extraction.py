"""Tests for HTML main-text extraction. All pages, ads and reader comments in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millcast.llm.html_extraction import (
    cluster_threshold,
    extract_page_text,
    extract_main_text,
    gaussian_smooth,
)
from millcast.llm.queries import page_texts
from tests.llm.corpus import to_multiset, documents, read_source_rows, generate_text

TITLE = generate_text(6, 1)
FIRST = generate_text(70, 2)
SECOND = generate_text(90, 3)
OTHER = generate_text(25, 4)
BODY = f"<p>Yes.</p><p>{FIRST}</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}<p>The end."
ARTICLE = f"{TITLE}\nYes.\n{FIRST}\nMore\none\ntwo\n{SECOND}\nThe end."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(3, n)}</a></li>' for n in range(8))
    + "</ul>"
)
REPLIES = "".join(
    f"<div><div><b>reader{n}</b></div><p>{generate_text(60, n + 10)}</p></div>"
    for n in range(6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article><header><h1>{TITLE}</h1>
        </header>{BODY}<footer>{OTHER}</footer></article><section>{REPLIES}</section></main><aside>{OTHER}</aside>""",
    "named boxes": f"""<div id="header">{OTHER}</div><div class="cookieNotice"><p>{OTHER}</p></div>
        <div class="page with-sidebar"><div class="post"><h1>{TITLE}</h1>{BODY}<div class="ad-slot">{OTHER}</div></div>
        <div class="sidebar"><p>{OTHER}</p></div></div><div id="comments">{REPLIES}</div>""",
    "nameless boxes": f"""<div><div>{LINKS}</div><div><p>{OTHER}</p></div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>Replies</h3>{REPLIES}</div></div><div>{LINKS}<p>{OTHER}</p></div></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}<td>{OTHER}<tr><td>{generate_text(5, 9)}</table>""",
    "form around all": f"""<form><nav>{LINKS}</nav><div><h1>{TITLE}</h1>{BODY}</div></form>""",
    "title outside": f"""<h1>{TITLE}</h1><div>{BODY}<form><p>{OTHER}</p><input></form>{LINKS}</div>""",
    "loose notices": f"""<div>{generate_text(60, 5)}</div><h1>{TITLE}</h1>{BODY}<div>{generate_text(60, 6)}</div>""",
    "comments inside": f"""<div><h1>{TITLE}</h1>{BODY}<div><h3>Replies</h3>{REPLIES}</div></div>""",
    "nested articles": f"""<article class="tag-social"><h1>{TITLE}</h1>{BODY}<article><p>{OTHER}</article></article>""",
    "deep body": f"""<article><h1>{TITLE}</h1><div><div><div>{BODY}</div></div><div>Print</div></div></article>""",
    "sections": f"""<div class=s><h1>{TITLE}</h1>
        {BODY.replace("<h2>", f"</div><div>{OTHER}</div><div class=s><h2>")}""",
    "no boxes": f"""{LINKS}<h1>{TITLE}</h1>{BODY}<p hidden>{OTHER}</p><noscript>{OTHER}</noscript>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>'
    assert extract_page_text(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "block", ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
)
def test_keeps_paragraphs_of_uneven_length_regardless_of_markup(block):
    paragraphs = ["Yes.", generate_text(400, 7), OTHER, "The end."]
    page = f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{''.join(map(block.format, paragraphs))}</div><div>{LINKS}</div>"
    assert extract_page_text(page) == "\n".join([TITLE, *paragraphs])


@pytest.mark.parametrize(
    "layout",
    ["{teaser}{story}", "{story}{teaser}", "<main>{teaser}{links}{story}</main>"],
)
@pytest.mark.parametrize(
    "heading", [f"<h1>{TITLE}</h1>", f"<h2>{TITLE}</h2>"], ids=["h1", "h2"]
)
def test_ignores_adjacent_teaser_and_its_heading(layout, heading):
    teaser = f"<article><h1>Read next</h1><p>{OTHER}</p></article>"
    story = f"<div class=post>{heading}{BODY}</div>"
    assert (
        extract_page_text(layout.format(teaser=teaser, story=story, links=LINKS))
        == ARTICLE
    )


def test_prefers_nested_body_of_titled_article_over_longer_replies():
    article = f"<article><h1>{TITLE}</h1><div><div>{BODY}</div></div></article>"
    assert extract_page_text(f"{article}<div>{REPLIES}</div>") == ARTICLE


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> a&amp;lt;b\n\t<b>c</b>d <a href=x>e</a>&#x1F600;<!-- no --> &eacute;<br>f<span class=ad>no</span></p>"
    assert extract_page_text(page) == "a&lt;b cd e😀 é\nf"


def test_smoothing_preserves_sum_and_clustering_separates_high_and_low_ratios():
    ratios = np.array([2.0, 1, 3, 2, 200, 4, 260, 240, 2, 1, 2, 3])
    smoothed = gaussian_smooth(ratios, 1)
    assert smoothed.sum() == pytest.approx(ratios.sum())
    assert (
        {4, 5, 6, 7}
        <= set(np.flatnonzero(smoothed >= cluster_threshold(smoothed)))
        <= set(range(3, 9))
    )
    assert cluster_threshold(np.array([100.0, 110, 120])) < 100


TAGS = "p div td tr li a b h1 br article main nav form header body html script svg table".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<div class=ad>",
    "<p hidden>",
    "<div/>",
]


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *["word ", OTHER] * 8,
                "<![x",
                "<!--",
                "<",
                "&#",
                "&#xD800;",
                "&#0;",
            ]
        )
    )
)
def test_malformed_html_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_main_text_handles_edge_case_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 5000
    deeply_nested_page = "<div><b>" * 20_000 + FIRST
    expected_by_page = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain": "plain",
        long_page: "\n".join([FIRST] * 5000),
    }
    expected_by_page |= {
        deeply_nested_page: FIRST,
        "<p>1 < 2" + "<a " * 20_000: "1 < 2",
        f"<p>a &#{'9' * 5000}; b": "a � b",
    }
    pages_df = documents(
        spark,
        [(None, page) for page in [*expected_by_page, "plain"]],
        ("page_id", "html"),
    )
    assert to_multiset(
        pages_df.select("html", extract_main_text("html"))
    ) == to_multiset([*expected_by_page.items(), ("plain", "plain")])
    assert (
        documents(spark, [], ("page_id", "html"))
        .select(extract_main_text("html"))
        .isEmpty()
    )


def test_extracts_article_text_from_sample_pages(spark, larger_sources):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_source_rows(larger_sources, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(page_texts(spark, larger_sources)) == to_multiset(expected)
