"""Tests for HTML text extraction, using a known article in a variety of synthetic page layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import jobs
from evenkeel.llm.html_extraction import extract_main_text, main_text
from tests.llm.samples import (
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

ARTICLE_LINES = [
    "A title",
    *(
        f"{generate_text(seed, 25)}, {generate_text(-seed, 20)}."
        for seed in range(1, 5)
    ),
    "Yes.",
]
TITLE, *PARAGRAPHS = f"<h1>{ARTICLE_LINES[0]}</h1>", *(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
ARTICLE_HTML = TITLE + "".join(PARAGRAPHS)
BOILERPLATE_HTML = f"<p>{generate_text('other', 20)}, {generate_text('more', 10)}.</p>"
LINKS_HTML = f"<ul>{''.join(f'<li><a href=/{seed}>{generate_text(seed, 9)}, too</a>' for seed in range(12))}</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BOILERPLATE_HTML}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside>{BOILERPLATE_HTML * 9}</aside></main><footer>{BOILERPLATE_HTML}</footer>""",
    "named": f"""<div id=cookieNotice>{BOILERPLATE_HTML}</div><div class="post tag-social">{ARTICLE_HTML}</div>
        <div class=sidebar-left>{BOILERPLATE_HTML * 9}</div>
        <section id=comments>{f"<article>{BOILERPLATE_HTML * 3}</article>" * 9}</section>""",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}{BOILERPLATE_HTML}</div></div><div>{BOILERPLATE_HTML}</div>",
    "unnamed comments": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>ann</b> wrote:{BOILERPLATE_HTML}</div>' * 20}</div></div>",
    "title apart": f"{BOILERPLATE_HTML}<div>{TITLE}</div><div>{''.join(PARAGRAPHS)}</div><p>All rights reserved.</p>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>All rights reserved.</table>",
    "clutter inside": f"""<article><header>{TITLE}<p>By someone</p></header>{PARAGRAPHS[0]}<div class="ad-slot">{BOILERPLATE_HTML}
        </div><div>{LINKS_HTML}</div><form><label>Name</label>{BOILERPLATE_HTML}</form>{"".join(PARAGRAPHS[1:])}
        <div hidden>{BOILERPLATE_HTML}</div><p style="display: none">x</p><footer>{BOILERPLATE_HTML}</footer></article>""",
    "siblings": f"""<div>{TITLE}<div>{"".join(PARAGRAPHS[:2])}</div><div class=promo>{BOILERPLATE_HTML}</div>
        <div>{"".join(PARAGRAPHS[2:4])}</div>{PARAGRAPHS[4]}<div>{LINKS_HTML}</div></div>""",
    "sections": f"<main>{TITLE}{''.join(f'<section><div>{part}</div></section>' for part in PARAGRAPHS)}</main>",
    "wrapped": f"<form><div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div></div></form>",
    "unclosed": f"<head><title>x</title><script>a='</p>'</script><div>{ARTICLE_HTML.replace('</p>', '<b>')}<!-- cut",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{'<br> <br>'.join(ARTICLE_LINES)}</div>",
    "run-together names": f"""<div class=topnav>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}<div class=adbox>{BOILERPLATE_HTML}</div></div>
        <div id=sidebarright>{BOILERPLATE_HTML * 9}</div><div id=usercomments>{BOILERPLATE_HTML * 9}</div><p id=cookiebar>We use them.""",
    "title in a header": f"<header><h1>Site</h1></header><main><header>{TITLE}</header>{''.join(PARAGRAPHS)}</main>",
    "misnested formatting": f"<font><b><article>{ARTICLE_HTML.replace(',', '</b>,</font>')}</article>{BOILERPLATE_HTML}",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n")
        == ARTICLE_LINES
    )


@pytest.mark.parametrize("wrapper", ["form", "div class=main-with-sidebar"])
def test_extracts_untitled_article_from_boilerplate_like_wrapper(wrapper):
    assert (
        main_text(
            f"<{wrapper}><div>{LINKS_HTML}</div><div>{''.join(PARAGRAPHS)}</div>"
        ).split("\n")
        == ARTICLE_LINES[1:]
    )


def test_handles_inline_markup_character_references_and_whitespace():
    page = """<article><p> Fish &amp;\n\tch<i>ip</i>s&nbsp;&#x263A;<br>at <a href=/x>Al&#39;s</a>&lt;b&gt;</p>
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p><a href=/y>A linked line</a></p></article>"""
    assert main_text(page) == "Fish & chips ☺ at Al's<b>\none\ntwo\na\nb\nA linked line"


def test_drops_boilerplate_when_article_is_short_or_missing():
    boilerplate = f"<nav>{LINKS_HTML}</nav><div class=ad>{BOILERPLATE_HTML}</div><div>{LINKS_HTML}</div><footer>{BOILERPLATE_HTML}</footer>"
    assert (
        main_text(f"{boilerplate}<article><p>Hi.</p></article>") == "Hi."
        and main_text(boilerplate) == ""
    )


def test_selects_first_container_on_tie():
    assert (
        main_text(
            "<article class=a><p>one</p></article><article class=b><p>two</p></article>"
        )
        == "one"
    )


def test_handles_deep_nesting_and_long_character_references():
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert (
        main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000};")
        == "A \N{REPLACEMENT CHARACTER}"
    )


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<!--", "<![", "<", "<script>", "<p><b>", "&#", "<a b  "]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 3


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <!-- --> <? p a li td div nav script br href= " & # ; x /'.split()
        )
    )
)
def test_malformed_html_produces_trimmed_nonempty_lines(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    long_page = "<p>word, word</p>" * 30_000
    pages_df = frame(
        [(1, None), (None, ""), (2, "plain"), (2, "plain"), (3, long_page)],
        "page_id long, html string",
    )
    rows = extract_main_text(with_clashing_columns(pages_df, "text")).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "plain",
        "plain",
        "\n".join(["word, word"] * 30_000),
    ]
    assert (
        keeps_clashing_columns(rows) and extract_main_text(pages_df.limit(0)).isEmpty()
    )


def test_extracts_article_element_text_from_sample_pages(spark, given_dir):
    def extract_article_text(page_html):
        inner_html = re.sub(
            "<[^>]*$",
            "",
            page_html.partition("<article>")[2].partition("</article>")[0],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in inner_html.split("<p>")
        )
        return "\n".join(filter(None, blocks))

    pages = jobs.read_table(spark, given_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert sorted(jobs.page_texts(spark, given_dir).collect()) == sorted(expected)
