from math import e, log

import pyarrow.parquet as pq
import pytest

from periapsis.llm.html_text import (
    Node,
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)

PARAGRAPHS = [generate_text(seed, 60) for seed in range(4)]
STORY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
STORY_TEXT = "\n\n".join(PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)


def test_composite_density_matches_formula():
    node = Node("div", None, characters=200, link_characters=40, tags=10, link_tags=2)
    assert composite_density(node, 0.3) == pytest.approx(
        20 * log(25) / log(log(200 / 160 * 40 + 60 + e))
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div><div>{STORY}</div><div>Popular {LINKS}</div></div><div><a>Map</a> | <a>Top</a></div>",
        f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>&copy; <a>Someone</a></table>",
        f"<form><div class='has-sidebar'><main>{STORY}</main><aside>{generate_text(9, 50)}</aside></div></form>",
        f"<header><h1>Site</h1></header><div>{STORY}</div><section id=comments>{STORY * 3}</section>",
        f"<article>{STORY}<div class='ad slot'>Buy</div>{LINKS}<form>Join</form><p hidden>No</p></article><div>Aside",
        f"<div><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div><div>{LINKS}</div><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}",
        f"<div id=siteHeader><h1>{generate_text(8, 40)}</h1></div><div class=post-header>{STORY}</div><p class=AD>Buy now",
    ],
    ids=[
        "no hints",
        "table layout",
        "wrapped",
        "long comments",
        "furniture inside",
        "two branches",
        "names",
    ],
)
def test_extracts_main_content_without_boilerplate(page):
    assert main_text(page) == STORY_TEXT


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<h1> A\n b </h1><p>c<b>d</b> &amp;lt; &#233;&eacute;<br>e</p>",
            "A b\n\ncd &lt; éé e",
        ),
        ("<p><b>open<br><p>next</i></p>tail", "open\n\nnext\n\ntail"),
        (
            '<SCRIPT>var t = "</p><p>x";</script><style>p{}</style><!-- <p>y --><p title="a>b">1 < 2</p>',
            "1 < 2",
        ),
        (
            "<header><h1>Title</h1></header><p>see <a href=x>this</a><p><a>link</a>",
            "Title\n\nsee this\n\nlink",
        ),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;", "�A"),
    ],
    ids=[
        "white space and references",
        "unclosed tags",
        "hidden markup",
        "heading and links",
        "huge references",
    ],
)
def test_converts_article_html_to_text(html, expected):
    assert (
        main_text(
            f"<nav>{LINKS}</nav><article>{html}</article><footer>{generate_text(1, 99)}</footer>"
        )
        == expected
    )


def test_prefers_short_article_element_over_longer_div():
    assert (
        main_text(f"<div>{STORY}</div><article><h1>Brief</h1><p>Just this.</article>")
        == "Brief\n\nJust this."
    )


def test_filters_by_density_within_article_element():
    tag_links = "<div><span>In</span> <a href=a>one</a> <a href=b>two</a></div>"
    page = f"<article><header><h1>Up</h1></header>{tag_links}<div>{STORY}</div><div>{STORY}</div><p>End.</article>"
    assert main_text(page) == f"Up\n\n{STORY_TEXT}\n\n{STORY_TEXT}\n\nEnd."


def test_sample_pages_yield_same_text_without_article_tag(data_root):
    pages = (
        pq.read_table(data_root / "sf0.01" / "pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    div_pages = [page.replace("article>", "div>") for page in pages]
    assert div_pages != pages
    assert list(map(main_text, div_pages)) == list(map(main_text, pages))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>x</nav>", ""),
        ("plain", "plain"),
        ("<div>" * 50_000 + "deep", "deep"),
    ]
    cases += [
        (f"<p>{long_text}", long_text),
        ("<p>cut<a href='" + "<a " * 100_000, "cut"),
        *[("<p>same", "same")] * 2,
    ]
    pages = documents(
        spark, ["old"] * 9, [*range(7), None, None], html=[html for html, _ in cases]
    )
    rows = collect_sorted(extract_main_text(with_clashing_columns(pages)))
    assert [row["text"] for row in rows] == [text for _, text in cases]
    assert_input_columns_preserved(rows[0])
    assert collect_sorted(extract_main_text(documents(spark, [], html=[]))) == []
