"""Tests for main text extraction with nested containers, unusual heading placement and unlabeled comments."""

from __future__ import annotations

from itertools import product

import pytest

from snowloom.llm.main_text import LineBlockConfig
from tests.llm.corpus import generate_text
from tests.llm.test_main_text import COMMENT, MENU, NOTE, TEASER

extract = LineBlockConfig().extract

# All pages are synthetic. In a template, ``{a}`` expands to a paragraph containing ``TEXTS["a"]``.
TEXTS = {
    name: generate_text(name, 50 + 10 * index) for index, name in enumerate("abcd")
}
TEXTS |= {"note": NOTE, "teaser": TEASER, "comment": COMMENT}
HTML_FRAGMENTS = {name: f"<p>{text}</p>" for name, text in TEXTS.items()} | {
    "menu": MENU,
    "h1": "<h1>Title</h1>",
}
COMMENT_TEMPLATE = "<div class=r><b>Kim</b>{comment}</div>"

PAGES = {
    "headline in a header": (
        "{menu}<div><header>{h1}</header>{a}{b}</div><footer>{note}</footer>",
        "Title a b",
    ),
    "headline in a page header": (
        "{menu}<div><div class=page-header>{h1}</div>{a}{b}</div>",
        "Title a b",
    ),
    "headings named header": (
        "<h1 class=header>Title</h1>{a}<h2 class=sub-header>Two</h2>{b}",
        "Title a Two b",
    ),
    "site name above the menu": (
        "<div><h1>Site</h1>{note}</div>{menu}<div><h2>Title</h2>{a}{b}</div>",
        "Title a b",
    ),
    "site name as a link": (
        "<div><h1><a href=/>Site</a></h1></div><div><h2>Title</h2>{a}</div>",
        "Title a",
    ),
    "top heading in a notice": (
        "<div class=cookie><h1>Cookies</h1>{teaser}</div><div>{h1}{a}</div>",
        "Title a",
    ),
    "top heading in a sidebar": (
        "<div class=sidebar><h1>About</h1>{comment}</div><article>{a}</article>",
        "a",
    ),
    "wrapper named sidebar": (
        "<div class=sidebar-right><article>{a}</article><div class=side>{teaser}</div>",
        "a",
    ),
    "teasers as articles": (
        "<div>{h1}{a}</div><div>"
        + "<article><h3><a href=x>More</a></h3>{teaser}</article>" * 3,
        "Title a",
    ),
    "thread in the article": (
        "<article>{h1}{a}<section><h3>Said</h3>"
        + COMMENT_TEMPLATE * 3
        + "</section></article>",
        "Title a",
    ),
    "thread of articles": (
        "<main><article>{h1}{a}</article>"
        + "<article>{comment}{comment}</article>" * 3,
        "Title a",
    ),
    "thread as a list": (
        "<div>{h1}{a}</div><div><h3>Said</h3><ol>" + "<li><b>Kim</b>{comment}" * 30,
        "Title a",
    ),
    "thread without bylines": (
        "<div>{h1}{a}{b}</div><div>" + "<div class=r>{comment}</div>" * 5,
        "Title a b",
    ),
    "sections that open briefly": (
        "<article>{h1}<div>{a}{b}</div><div><p>Two</p>{c}</div><div><p>Three</p>{d}</div></article>",
        "Title a b Two c Three d",
    ),
    "quote in nested boxes": (
        "{menu}<div>{h1}{d}<div><div>{b}</div></div>{a}</div><div>{note}</div>",
        "Title d b a",
    ),
    "table in a box": (
        "<div>{h1}{d}<div><table><tr><td>x<td class=n>y</table></div>{a}</div>",
        "Title d x y a",
    ),
    "split by an advert": (
        "<div class=x>{h1}{a}{b}</div><div class=ad>{teaser}</div><div class=x>{c}{d}</div><div>{note}</div>",
        "Title a b c d",
    ),
    "lead and body": (
        "<div>{h1}<div class=x>{a}</div><div class=y>{b}</div></div><div>{note}</div>",
        "Title a b",
    ),
    "unlike sections": (
        "<main>{h1}<section class=x>{b}{c}{d}</section><section>{a}</section>",
        "Title b c d a",
    ),
    "named content without a headline": (
        "<div id=content>{a}</div><div class=x>{teaser}</div>",
        "a",
    ),
    "coloured code": (
        "<article>{a}<pre><span class=hljs-comment>#note</span></pre></article>",
        "a #note",
    ),
    "hidden by style": (
        "<div>{a}<p style='VISIBILITY: hidden'>x</p><p style='DISPLAY : none'>y</p></div>",
        "a",
    ),
    "imprint below links": (
        "{menu}{h1}{a}<hr><p><a href=x>Terms</a> <a href=y>Help</a><p>&copy; Site",
        "Title a",
    ),
    "empty article": (
        "<div>{menu}</div><article></article><div class=x>{note}</div>",
        "",
    ),
    "picture as article": (
        "<article><img src=x></article><div><h2>Title</h2>{a}</div>",
        "Title a",
    ),
    "titled comments": (
        "<div><h2>Title</h2><p>Hi</div><div><h3>Comments (9)</h3>" + "{comment}" * 9,
        "Title Hi",
    ),
    "comments in the same box": (
        "{menu}<div>{h1}{a}<h3>2 Replies</h3>{comment}<h4>Kim</h4>{comment}</div>",
        "Title a",
    ),
    "header of a section": (
        "<div>{h1}{a}<div class=section-header><h2>Two</h2></div>{b}</div>",
        "Title a Two b",
    ),
    "header of a table": (
        "<div>{h1}{a}<table><tr class=header><th>x<tr><td>y</table>{b}</div>",
        "Title a x y b",
    ),
    "wrapper named after the layout": (
        "<div class=layout-sidebar><div>{a}</div><div class=sidebar>{teaser}",
        "a",
    ),
    "body named after a feature": (
        "<article>{h1}<div class='text ads-enabled'>{a}</div></article>",
        "Title a",
    ),
    "page in a form": (
        "<form>{menu}<div>{a}{b}</div><div class=footer>{note}</div></form>",
        "a b",
    ),
    "nothing but a form": ("<form>{note}<input></form>", ""),
    "lesser headline": (
        "<div class=x><h2>Title</h2>{b}</div><div class=y><h3>About</h3>{teaser}</div>",
        "Title b",
    ),
    "lesser heading aside": (
        "<div class=x>{c}{d}</div><div class=y><h2>About</h2>{teaser}</div>",
        "c d",
    ),
}

# Maps HTML inserted between two article paragraphs to the lines it adds to the extracted text.
INSERTS = {
    "<ins class=adsbygoogle>Buy</ins><div class=adslot>{teaser}</div><div id=adbox>{teaser}</div>": [],
    "<div aria-label=Advertisement>{teaser}</div><div data-ad-slot=3>{teaser}</div>": [],
    "<div id=commentlist>{comment}</div><div class=cookiebar>{note}</div><div class=sitefooter>{note}</div>": [],
    "<div itemprop=comment>{comment}</div><div ROLE=Alert>{note}</div><div class=author-bio>{teaser}</div>": [],
    "<div aria-hidden=true>{note}</div><p class=hidden>x<p class=overflow-hidden>y<i class=sr-only>z</i>": [
        "y"
    ],
    "<div class=layout__sidebar>{teaser}</div>": [],
    "<section><h2>Related articles</h2>{teaser}</section>": [],
    "<h2>Advertisement</h2>{teaser}<h2>Two</h2>": ["Two"],
    "<h2>Comments on the law</h2>": ["Comments on the law"],
    "<div><h3>More</h3>{menu}</div>": [],
    "<h3>Sources</h3>{menu}": ["Sources"],
    "<ul><li>x<li><a href=y>y</a><li>z</ul>": ["x", "y", "z"],
    "<table><tr><td><a href=x>x</a><td>y</table>": ["x", "y"],
    "<blockquote>x<footer>Kim</footer></blockquote>": ["x", "Kim"],
    "<h2>Two<a class=headerlink href=#two>¶</a></h2>": ["Two"],
    "<section id=social-policy><h2>Social policy</h2><p>x</section>": [
        "Social policy",
        "x",
    ],
}

PAGE_HEADERS = [
    "",
    "<header><h1>Site</h1>{note}</header><nav>{menu}</nav>",
    "<div id=masthead><h1><a href=/>Site</a></h1></div><div class=menu>{menu}</div><div class=consent>{note}</div>",
    "<div class=t1>{note}</div><div class=t2><h1>Site</h1></div><div class=t3>{menu}</div>",
]
CONTENT_WRAPPERS = [
    "<article>%s</article>",
    "<main>%s</main>",
    "<div id=content>%s</div>",
    "<div class=m><div>%s</div></div>",
]
PAGE_FOOTERS = [
    "",
    "<aside>{teaser}</aside><form>{note}<input></form><footer>{note}</footer>",
    "<div id=comments>"
    + COMMENT_TEMPLATE * 5
    + "</div><div class=widget>{teaser}</div><div class=footer>{note}</div>",
    "<div class=b1><h3>Said</h3>"
    + COMMENT_TEMPLATE * 5
    + "</div><div class=b2>{menu}{teaser}</div><div class=b3>{note}</div>",
]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_full_article_without_boilerplate(name):
    template, expected = PAGES[name]
    assert extract(template.format(**HTML_FRAGMENTS)) == "\n".join(
        TEXTS.get(word, word) for word in expected.split()
    )


@pytest.mark.parametrize("insert", INSERTS)
def test_removes_only_boilerplate_between_paragraphs(insert):
    page = f"<article>{{h1}}{{a}}{insert}{{b}}</article>".format(**HTML_FRAGMENTS)
    assert extract(page).split("\n") == [
        "Title",
        TEXTS["a"],
        *INSERTS[insert],
        TEXTS["b"],
    ]


@pytest.mark.parametrize(
    "paragraphs",
    [[generate_text("short", 20)], ["Hi", *TEXTS.values(), "Bye"]],
    ids=["short", "long"],
)
def test_extracts_article_from_all_layout_combinations(paragraphs):
    article = "{h1}" + "".join(f"<p>{text}</p>" for text in paragraphs)
    for header, wrapper, footer, body_start in product(
        PAGE_HEADERS, CONTENT_WRAPPERS, PAGE_FOOTERS, ["<body>", "<body><div id=page>"]
    ):
        template = body_start + header + wrapper % article + footer
        assert extract(template.format(**HTML_FRAGMENTS)).split("\n") == [
            "Title",
            *paragraphs,
        ], (body_start, header, wrapper, footer)
