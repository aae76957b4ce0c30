import re
from html import unescape

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.extraction import extract_text, extract_main_text
from tests.llm.corpus import create_df, with_extra_columns
from tests.support.compare import assert_rows_equal, to_multiset

# Fragments used to build synthetic HTML pages.
TITLE, SHORT = "Tides of the north", "So it is."
ONE, TWO, THREE = (
    f"{word} of the article goes on for a while. " * 5 + "End." for word in "ABC"
)
BOILERPLATE_TEXT = (
    "Words that belong to no article, though there are enough of them to pass for one."
)
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(6))
    + "</ul>"
)
BODY = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p><p>{SHORT}</p>"
COMMENTS = f"<div><b>A reader</b><p>{BOILERPLATE_TEXT}</p></div>" * 30
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><main><article>{BODY}
        <section id=comments>{COMMENTS}</section></article><aside>{BOILERPLATE_TEXT}</aside></main>
        <form><label>Mail</label><textarea>{BOILERPLATE_TEXT}</textarea></form><footer>{BOILERPLATE_TEXT}""",
    "named": f"""<div class=cookieNotice>{BOILERPLATE_TEXT}</div><div class='page has-sidebar'><div>{BODY}</div>
        <div id=right-sidebar>{BOILERPLATE_TEXT * 20}</div></div><div style='display: none'>{BOILERPLATE_TEXT}</div>""",
    "unnamed": f"""<div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div class=x1>{BODY}</div><div class=x2>
        <h3>More</h3><p>{BOILERPLATE_TEXT}</p>{MENU}</div><div>{COMMENTS}</div><div>{BOILERPLATE_TEXT}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{BOILERPLATE_TEXT}</tr><tr><td>{BOILERPLATE_TEXT}</table>",
    "bare": f"{MENU}{BODY}{MENU}<p>All rights reserved.",
    "wrapped": f"<form id=page><nav>{MENU}</nav><div>{BODY}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1><p>By someone</p></header><div><p>{ONE}</div>
        <div class=ad>{BOILERPLATE_TEXT}</div><p>{TWO}<button>Share</button></p>{MENU}<blockquote>{THREE}
        </blockquote><p>{SHORT}</p></article><article><h2>Next</h2><p>{BOILERPLATE_TEXT}</p></article>""",
    "sections": f"""{MENU}<h1>{TITLE}</h1><div class=part><p>{ONE}<p>{TWO}</div>
        <div class=part><p>{THREE}<p>{SHORT}</div><div><h3>Elsewhere</h3><p>{BOILERPLATE_TEXT}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><title>T</title><style>p{}</style><script>a='</p>';</script><!-- <p>x -->"
    assert extract_main_text(head + LAYOUTS[layout]).split("\n\n") == [
        TITLE,
        ONE,
        TWO,
        THREE,
        SHORT,
    ]


@pytest.mark.parametrize("cut", [1, 2, 3])
@pytest.mark.parametrize(
    "page",
    [
        "{}",
        f"{MENU}{{}}<div><h3>Elsewhere</h3><p>{BOILERPLATE_TEXT}</div>",
        f"<main>{{}}</main><div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
        f"<div class=post>{{}}</div><div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
        f"<div>{{}}<div>{COMMENTS}</div></div>",
        f"<table><tr><td>{{}}<td><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</table>",
    ],
    ids=["bare", "teaser", "main", "post", "comments", "table"],
)
def test_extracts_full_article_split_across_css_classes(page, cut):
    blocks = [ONE, TWO, THREE, TWO, ONE]
    intro, body = (
        "".join(f"<p>{b}</p>" for b in part) for part in (blocks[:cut], blocks[cut:])
    )
    article_html = (
        f"<div class=intro><h1>{TITLE}</h1>{intro}</div><div class=body>{body}</div>"
    )
    assert extract_main_text(page.format(article_html)).split("\n\n") == [
        TITLE,
        *blocks,
    ]


def test_keeps_short_section_inside_article_container():
    html = f"""<div class=post><div class=body>{BODY}</div><h2>{SHORT}</h2>
        <div class=close><p>{ONE}<p>{SHORT}</div></div><div><h3>Elsewhere</h3><p>{BOILERPLATE_TEXT}</div>"""
    assert extract_main_text(html).split("\n\n") == [
        TITLE,
        ONE,
        TWO,
        THREE,
        SHORT,
        SHORT,
        ONE,
        SHORT,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p title='a>b'>x &lt;b&gt;&#233;&#x1F642;&amp;amp; y</p>", "x <b>é🙂&amp; y"),
        ("<P> a\n\t<b>b</b>c<br>d <a href=x>e</a></P><p>1 < 2", "a bc d e\n\n1 < 2"),
        ("text <script>never closed", "text"),
        ("&#" + "9" * 5000 + ";&#xD800;", "��"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (f"<nav>{BOILERPLATE_TEXT}</nav>{MENU}", ""),
    ],
    ids=["references", "space", "unclosed", "no character", "nested", "furniture"],
)
def test_decodes_and_normalizes_text_blocks(html, text):
    assert extract_main_text(html) == text


def test_extracts_articles_from_sample_pages(spark, samples):
    def extract_article(html):
        blocks = re.split(r"<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    source_dir = str(samples / "sf0.01")
    pages = jobs.read_table(spark, source_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_rows_equal(
        to_multiset(jobs.page_texts(spark, source_dir)), to_multiset(expected)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, "<p>long</p>" * 50_000),
    ]
    pages = with_extra_columns(
        create_df(spark, rows, "page_id bigint, html string"), "text", "lines"
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["long"] * 50_000)),
    ]
    assert extract_text(pages).columns == pages.columns
    assert to_multiset(extract_text(pages), "page_id", "text") == to_multiset(expected)
    assert extract_text(pages.limit(0)).collect() == []
