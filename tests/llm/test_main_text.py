"""Test that main text extraction keeps the full article and removes boilerplate, with or without semantic markup."""

from __future__ import annotations

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snowloom.llm.jobs import extract_main_text
from snowloom.llm.main_text import LineBlockConfig, main_text
from tests.llm.corpus import documents, generate_text
from tests.support import data_dir, rows_of

extract = LineBlockConfig().extract

# Fragments of a synthetic page.
BLOCKS = [
    "A headline",
    "Hi.",
    generate_text(1, 90),
    "Of.",
    "So.",
    "Be.",
    generate_text(2, 60),
    "The end.",
]
FIRST_HALF = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:4]
)
SECOND_HALF = "".join(f"<p>{block}</p>" for block in BLOCKS[4:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
NOTE = generate_text("note", 25)
TEASER = generate_text("teaser", 40)
COMMENT = generate_text("comment", 70)
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <a\thref=x> </a> <h1> <form> <td> <tr> <li> <b> < > & x é".split(
    " "
)
TAG_SOUP_TOKENS += [
    "<article>",
    "</article>",
    "<h2>",
    "</h2>",
    "<h2>Comments</h2>",
    "<li><a href=x>x</a>",
    "<div class=ad>",
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{NOTE}</header><nav>{MENU}</nav><main><article>{FIRST_HALF}
        <aside>{TEASER}</aside>{SECOND_HALF}<footer>{NOTE}</footer><article><p>{COMMENT * 9}</article></article></main>
        <form><label>{NOTE}</label><textarea>{NOTE}</textarea><button>Send</button></form><footer>{NOTE}</footer>""",
    "telling classes": f"""<div class="cookieNotice">{NOTE}</div><div id="header">{NOTE}</div>
        <div class="content-sidebar-wrap"><div class="post has-comments">{FIRST_HALF}<div class="ad">{TEASER}</div>
        {SECOND_HALF}</div><div id="comments"><p>{COMMENT * 9}</p></div><div class="sidebar"><p>{TEASER}</div></div>""",
    "opaque classes": f"""<div class="a1">{NOTE}</div><div class="a2">{MENU}</div><div class="a3"><div class="a4">
        {FIRST_HALF}{MENU}{SECOND_HALF}</div><div class="a5">{f'<div class="a6"><p>Kim</p><p>{COMMENT}</p></div>' * 9}
        </div></div><div class="a7"><p>{TEASER}</p></div><div class="a8">{NOTE}</div>""",
    "sections below the headline": f"""<div class="a1">{NOTE}</div><div class="a2"><h1>{BLOCKS[0]}</h1>
        <div class="a3">{FIRST_HALF.partition("</h1>")[2]}</div><div class="a3">{SECOND_HALF}</div>
        <div class="a4"><div><p>{COMMENT}</p></div></div></div>""",
    "a box for the headline": f"""<div class="a1">{FIRST_HALF.replace("</h1>", '</h1></div><div class="a2">')}
        {SECOND_HALF}</div><div class="a3"><p>{COMMENT}</p><p>{COMMENT}</p></div>""",
    "layout table": f"""<table><tr><td>{MENU}<td>{FIRST_HALF}{SECOND_HALF}<td><p>{TEASER}<p>{NOTE}
        <tr><td colspan=3>{NOTE}</table>""",
    "a box per paragraph": f"<div>{MENU}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "all in a form": f"<form>{MENU}<div>{FIRST_HALF}{SECOND_HALF}</div><div role=contentinfo>{NOTE}</div></form>",
    "no end tags": f"<BODY><P CLASS=ad>{TEASER}<P>" + "<P><B>".join(BLOCKS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    head = '<!DOCTYPE html><html><head><title>Title</title><script>let p = "</p>"</script><style>p{}</style></head>'
    assert extract(head + LAYOUTS[layout]) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t b&nbsp;c <i>d</i>e &lt;f&gt; &amp;amp; &#233;&#x1F642;</p>",
            "a b c de <f> &amp; é🙂",
        ),
        (
            "<p title='a > b'>1 < 2<!-- <p>no --><br>3 <span hidden>no</span>4",
            "1 < 2\n3 4",
        ),
        (
            '<p>See <a href="x">this page</a> for more.<p><a href="y">One link</a>',
            "See this page for more.\nOne link",
        ),
        (
            "<p>Table:<table><tr><td>a<td>b<tr><td>c<td>d</table><p>Done",
            "Table:\na\nb\nc\nd\nDone",
        ),
        ("plain text", "plain text"),
        ("<p>cut off <a href='", "cut off"),
        (f"<nav>{MENU}</nav><footer>{NOTE}</footer>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract(page) == text


def test_drops_low_density_text_between_dense_blocks():
    blocks = [generate_text(1, 80), "a stray line", generate_text(2, 80)]
    page = "".join(
        f'<div class="box{n}"><p>{text}</div>' for n, text in enumerate(blocks)
    )
    assert extract(page) == f"{blocks[0]}\n{blocks[2]}"
    assert LineBlockConfig(surge=5, min_share=0).extract(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<div>", "<b></i>", '<a b="', "<!--", "<svg ", "1", "<p><b>", "<td>x"],
)
def test_processes_pathological_pages_in_linear_time(unit):
    start_time = time.process_time()
    extract("<i><p>&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_tag_soup_yields_trimmed_non_empty_lines(tokens):
    text = extract("".join(tokens))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = f"<article>{f'<p>{NOTE}</p>' * 20_000}</article>"
    pages = documents(
        spark, [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (None, long_page)]
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (None, "\n".join([NOTE] * 20_000)),
    ]
    assert rows_of(pages.select("doc_id", main_text("text"))) == expected
    assert rows_of(pages.limit(0).select(main_text("text"))) == []


def test_job_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in pq.read_table(f"{data_dir('sf0.01')}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(extract_main_text(spark, data_dir("sf0.01"))) == sorted(expected)
