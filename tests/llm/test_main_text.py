"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinrank.llm.__main__ import main
from kinrank.llm.main_text import extract_main_text, extract_page_text
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import make_prose, table, with_conflicting_columns

ONE = make_prose(1, 80)
TWO = make_prose(2, 50)
OTHER = make_prose(3, 200)
BLURB = make_prose(4, 14)
BODY = f"<h1>Title</h1><p>{ONE}<ul><li>first<li>second</ul><p>{TWO}</p><p>End</p>"
ARTICLE = f"Title\n{ONE}\nfirst\nsecond\n{TWO}\nEnd"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))

LAYOUTS = {
    "semantic tags": f"""<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <aside>{OTHER}</aside></main><form><p>{BLURB}</form><footer>{BLURB}</footer>""",
    "named divisions": f"""<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar">{BODY}
        <div class=ad-slot>{BLURB}</div></div>
        <div id=comments><article><p>{OTHER}</article></div>""",
    "unnamed divisions": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>{BLURB}</div>
        <div class=c>{BODY}<ol>{LINKS}</ol></div><div class=d><p>{BLURB}<p>Imprint</div>""",
    "layout table": f"""<table><tr><td class=l><div>{BLURB}</div><td class=r><div>{BODY}</div>
        </table><p>Imprint""",
    "form around the page": f"<form><p>{BLURB}</p><article>{BODY}</article></form>",
    "form around unnamed parts": f"<form><ul>{LINKS[:90]}</ul><div>{BODY}</div></form>",
    "frame named after its layout": f"""<a href=#top>Skip</a><div class="content-sidebar-wrap">
        <article>{BODY}</article><div class=sidebar>{OTHER}</div></div>""",
    "frame without a marked article": f"""<div class="sticky-header"><div class=post>{BODY}</div>
        <footer>{BLURB}</footer></div>""",
    "unseen text": f"""<title>T</title><style>p{{}}</style><script>x = "<p>{OTHER}</p>"</script>
        <!-- <p>{OTHER}</p> -->
        <div>{BODY}<p hidden>{OTHER}<p style="display: none">{OTHER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p> a &amp;lt; &#233;&#x1F600;\n\t<B>b</B>c <br>d", "a &lt; é😀 bc\nd"),
        ('<p title="a > b">1 < 2 <a href=x>and</a> 3 > 2', "1 < 2 and 3 > 2"),
        (f"<div>{BLURB}</div><article><h1>Hi.</h1><p>Hi.</article>", "Hi.\nHi."),
        (
            f"<article><header><h1>T</h1><p>Share</header><p>{ONE}</article>",
            f"T\n{ONE}",
        ),
        (f"<div><h1>T</h1><div><p>{ONE}</div></div>", f"T\n{ONE}"),
        (
            f"<article><h2>T</h2><div><div><div>{ONE}</div></div></div></article>",
            f"T\n{ONE}",
        ),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        (f"<div class=sidebar><p>{OTHER}</div><footer>Imprint</footer>", ""),
        (f"<div id=comments><article><p>{OTHER}</article></div>", ""),
        (
            f"<article>Hi.</article><div class=sidebar><article>{OTHER}</article></div>",
            "Hi.",
        ),
        (
            "<p>a <span class=ad>Buy <span>it</span> now</span> b<span hidden>x</span>c",
            "a bc",
        ),
        ("<p>One. <ins class=adsbygoogle>never closed<p>Two.", "One.\nTwo."),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        pytest.param(
            f"a &#{'9' * 5000}; &#{'0' * 5000}98;", "a \ufffd b", id="long references"
        ),
        ("plain text", "plain text"),
        ("</div></p>text<p", "text"),
    ],
)
def test_markup_edge_cases(source, expected):
    assert extract_page_text(source) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", '<a b="', "<!--", "<script", "</b>", "<p x=y"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_page_text("<p>Start.</p>" + piece * 100_000) == "Start."


@given(
    st.lists(
        st.sampled_from("< > </ p div li a article nav br = ' x & ;".split() + [" "])
    )
)
def test_output_lines_are_trimmed_and_non_empty(tokens):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(tokens)).splitlines()
    )


def test_edge_case_rows(spark):
    paragraphs = [make_prose(n, 40) for n in range(3000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>" + "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string()), "text"
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text").collect(),
        [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, "\n".join(paragraphs))],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_cli_report_on_sample_pages(spark, tmp_path):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    input_dir = data_dir("sf0.1")
    pages = fetch(input_dir, "SELECT page_id, url, html FROM pages")
    expected = [
        (*page, extract_article(page_html), len(extract_article(page_html)))
        for *page, page_html in pages
    ]
    main(["page_texts", input_dir, f"{tmp_path}/out"], spark)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").collect(), expected)
