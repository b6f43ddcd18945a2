import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterwatch.llm.html_text import (
    LineBlockParams,
    extract_main_text,
    find_dense_regions,
    with_main_text,
)
from meterwatch.session import create_local_dataframe
from tests.llm.corpora import generate_text
from tests.support import get_physical_plan

ONE = generate_text(60, 1)
TWO = generate_text(50, 2)
NOISE = generate_text(25, 3)
NAV_LINKS = "".join(f'<li><a href="/{i}">{generate_text(6, i)}</a>' for i in range(9))
ARTICLE = f"<h1>Title</h1><p>{ONE}<p>Short.</p><p>{TWO}</p>"
PAGES = {
    "semantic tags": f"<header>{NOISE}</header><nav>{NAV_LINKS}</nav><article>{ARTICLE}</article><aside>{ONE}</aside>",
    "class names": f'<div class="cookie-bar">{ONE}</div><div>{ARTICLE}</div><div id="comments"><p>{TWO * 9}</div>',
    "no hints": f'<div class="a">{NAV_LINKS}</div><div class="b">{ARTICLE}</div><div class="c">{NOISE}</div>',
    "no containers": f"{NAV_LINKS}{ARTICLE}{NAV_LINKS}<p>{NOISE}",
    "split by an advert": f'<div><h1>Title</h1>{ONE}<div class="ad">{NOISE}</div>Short.<br>{TWO}</div>',
    "split by an inset": f'<div><h1>Title</h1>{ONE}<p>Short.<div class="x">{NOISE[:60]}</div>{TWO}</div>',
    "all in a form": f'<div id="header"><h1>Site</h1></div><form>{NOISE}<main>{ARTICLE}</main></form>',
    "unmarked comments": f"<div>{ARTICLE}</div>" + f'<div class="c">{NOISE}</div>' * 30,
    "only a teaser is an article": f"<div>{ARTICLE}</div><article>{NOISE}</article>",
    "title above the article": f"<main><h1>Title</h1><article>{ONE}<p>Short.<p>{TWO}</article>{NOISE}</main>",
    "sections": f"<article><header><h1>Title</h1></header><section>{ONE}</section><div>Short.</div>{TWO}</article>",
    "title apart": f'<div><div class="b"><h1>Title</h1></div><div class="c">{ONE}<p>Short.<p>{TWO}</div></div>',
    "teasers": f"<main><article>{ARTICLE}</article><article><h2>More</h2>{NOISE}</article></main>",
    "code and forms": f'<title>{ONE}</title><script>"</p>{ONE}"</script><!-- <p>{ONE} -->{ARTICLE}<form>{ONE}</form>',
    "hidden": f'<body class="nav"><div class="has-sidebar" title="a>b">{ARTICLE}<p hidden>{ONE}</p></div><style>p{{',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_main_text(PAGES[layout]) == f"Title\n{ONE}\nShort.\n{TWO}"


@pytest.mark.parametrize("main", ["<main>{}</main>", '<div role="main">{}</div>'])
@pytest.mark.parametrize("first", ["section", "article"])
@pytest.mark.parametrize("second", ["section", "article"])
def test_keeps_short_section_in_main_element(main, first, second):
    long_text = generate_text(300, 4)
    inner_html = f"<{first} id=a><h1>Title</h1>{long_text}</{first}><aside>{ONE}</aside><{second} id=b>{TWO}</{second}>"
    assert (
        extract_main_text(f"{main.format(inner_html)}<div>{ONE}</div>")
        == f"Title\n{long_text}\n{TWO}"
    )


def test_keeps_short_article_alongside_longer_text_in_main_element():
    page = f"<main><article><h1>Title</h1>Short.</article><div>{ONE}</div></main>"
    assert extract_main_text(page) == f"Title\nShort.\n{ONE}"


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<P> 1 < 2 &amp;amp; <b>b</b>old\n\t&lt;p&gt; &#233;&nbsp; <a href=x>link</a> </P>"
    assert extract_main_text(page) == "1 < 2 &amp; bold <p> é link"


def test_dense_region_spans_from_density_rise_to_drop():
    line_lengths = [20, 0, 0, 0, 5, 90, 0, 0, 7, 0, 0, 0, 30, 30, 30]
    assert list(find_dense_regions(line_lengths, LineBlockParams())) == [
        (4, 9),
        (12, 15),
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "a",
                "<!--",
                "script",
                "=",
                '"',
                " ",
                "&#",
                "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_edge_case_pages_produce_one_row_each_without_shuffle(spark):
    large_page = "<div>" * 5_000 + f"<p>{ONE}" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<ul>{NAV_LINKS}</ul>"),
        (None, "plain"),
        (None, "plain"),
        (4, large_page),
    ]
    pages = create_local_dataframe(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    actual = with_main_text(pages)
    assert "Exchange" not in get_physical_plan(actual)
    assert [row.text for row in actual.collect()] == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join([ONE] * 5_000),
    ]
    assert with_main_text(pages.limit(0)).collect() == []
