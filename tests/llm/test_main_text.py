"""Tests for main text extraction. The pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.main_text import composite_density, extract_main_text, main_text
from tallyhouse.llm.page_tree import Node
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, generate_text
from tests.support import get_executed_plan, values

A, B, C, D = (
    generate_text(seed, num_words) for seed, num_words in enumerate((60, 35, 80, 50))
)
BOILERPLATE_TEXT = generate_text(9, 25)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">link number {n}</a>' for n in range(8))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>Short.</p><p>{C}</p>"
ARTICLE_BLOCKS = ["Title", A, B, "Short.", C]


def blocks(page):
    return main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "layout",
    [
        "<header>{noise}</header><nav>{links}</nav><div>{story}</div><aside>{noise}</aside>",
        "<div>{links}</div><div><div>{story}</div><div>{links}</div></div><div>{noise}</div>",
        "<div>{noise}</div><div>{links}</div><div>{story}</div><div><p>{noise}</p></div>",
        "<div>{story}</div><div>{links}<article><p>{noise}</article></div>",
        "<table><tr><td>{links}<td>{story}<tr><td>{noise}</table>",
        '<div class="sidebar-layout"><div>{story}</div><div class="sideAds">{noise}</div></div>',
        '<body class="comments"><form><div>{links}</div><div>{story}</div></form>',
        '<main>{story}<div id="comments"><p>{noise}<p>{noise}{noise}{noise}<p>{noise}</div></main>',
        '<article>{story}<div>{links}</div><p class="ad">{noise}<form>{noise}</form></article>',
        '<div hidden>{noise}</div><div style="display: none">{noise}</div>{story}',
        '<article class="post comments-open">{story}</article><div>{noise}</div>',
        '<main class="sidebar-right">{story}</main><div><p>{noise}</div>',
        '<article>{story}<span class="ad">{noise}</span><div>Advertisement</div></article>',
        "<article>{story}<h3>Related articles</h3>{links}</article>",
        "<article>{story}<section><h2>2 Comments</h2><p>{noise}<p>{noise}</section></article>",
        "<article>{story}<article><p>{noise}</article><article><p>{noise}</article></article>",
        "<div><div>{story}</div><div><h2>Kommentare (3)</h2><p>{noise}<p>{noise}<p>{noise}</div>",
        "<div><h1>Site</h1></div><div>{links}</div><div>{story}</div><div>{noise}</div>",
        "{links}<div><div>{story}</div><div><h3>About</h3><p>{noise}{noise}<p>{noise}</div></div>",
        "<site-header>{noise}</site-header><my-story>{story}</my-story><cookie-bar>{noise}",
        '<div>{story}<div class="adbox">{noise}</div><div id="bottomnav">{noise}</div></div>',
        '<div>{story}<span class="cookie-notice">{noise}</span></div>',
        '<article>{story}<div aria-label="Advertisement">{noise}</div></article>',
    ],
)
def test_extracts_article_across_layouts(layout):
    assert (
        blocks(layout.format(story=ARTICLE_HTML, links=LINKS, noise=BOILERPLATE_TEXT))
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Title</h1><div><p>{A}<p>{B}<p>{C}</div><div><p>{D}</div></div><div>{links}</div>",
        "<main><h1>Title</h1><div><p>{A}<p>{B}<p>{C}</div>{links}<div><p>{D}</div></main>",
        '<div><h1>Title</h1><div class="lead">{A}</div><div><p>{B}<p>{C}<p>{D}</div></div>',
        "{links}<div><div><h2>Title</h2></div><div><p>{A}<p>{B}<p>{C}<p>{D}</div></div>",
        "{links}<table><tr><td><h1>Title</h1><tr><td>{A}<tr><td>{B}<tr><td>{C}<tr><td><p>{D}",
        "<form>{links}<div><h2>Title</h2><p>{A}<p>{B}<p>{C}<p>{D}</div></form>",
        '<div class="sidebar-left">{links}<div><h2>Title</h2><p>{A}<p>{B}<p>{C}<p>{D}</div></div>',
        '{links}<article class="comments-open"><h2>Title</h2><p>{A}<p>{B}<p>{C}<p>{D}</article>',
        '<div><h2 class="header">Title</h2><p>{A}<p>{B}<p>{C}<p><my-note>{D}</my-note></div>',
    ],
)
def test_preserves_all_article_blocks(layout):
    assert blocks(layout.format(A=A, B=B, C=C, D=D, links=LINKS)) == [
        "Title",
        A,
        B,
        C,
        D,
    ]


def test_excludes_comment_with_author_in_article_container():
    comment = f"<div><div>someone</div><p>{BOILERPLATE_TEXT}</div>"
    page = f"{LINKS}<div><h1>Title</h1><div><p>{A}<p>{B}<p>{C}</div>{comment}</div>"
    assert blocks(page) == ["Title", A, B, C]


def test_excludes_boilerplate_with_heading():
    assert (
        main_text(
            f'<nav>{LINKS}</nav><div class="sidebar"><h2>About</h2><p>{BOILERPLATE_TEXT}</div>'
        )
        == ""
    )


def test_excludes_comments_without_semantic_markup():
    comment = f'<div><div><a href="/u">someone</a></div><p>{BOILERPLATE_TEXT}</p><a href="/r">Reply</a></div>'
    for count in (1, 3, 30):
        page = f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{comment * count}</div></div>"
        assert blocks(page) == ARTICLE_BLOCKS


def test_excludes_comments_with_authors_even_when_longer_than_article():
    comment = f"<div><b>someone</b> <span>2 days ago</span><p>{BOILERPLATE_TEXT * 6}</p></div>"
    assert (
        blocks(f"<div><div>{ARTICLE_HTML}</div><div>{comment * 12}</div></div>")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize("tag", ["section", "b"])
def test_preserves_article_containing_boilerplate_keywords(tag):
    code = '<pre>x <span class="comment"># why</span></pre><ul><li>Advertisement</ul>'
    sections = f"<{tag}><h2>Names</h2><p>{A}</p></{tag}><{tag}><h2>Comments</h2><p>{B}{code}</{tag}>"
    expected = ["Title", "Names", A, "Comments", B, "x # why", "Advertisement"]
    assert blocks(f"<article><h1>Title</h1>{sections}</article>") == expected


def test_labelled_columns_under_site_name_are_not_classified_as_comments():
    columns = (
        f"<div><div>News</div><p>{A}<p>{B}<p>{C}</div><div><div>About</div><p>Us.</div>"
    )
    assert {A, B, C} <= set(
        blocks(f"<div><h1>Site</h1><p>Tagline</div><div>{columns}</div>")
    )


def test_labelled_entries_in_article_are_not_classified_as_comments():
    entries = f"<div><div>Monday<p>{A}</div><div>Tuesday<p>{B}</div></div>"
    page = f"<article><div><h1>Title</h1><p>Lead.</div>{entries}</article>"
    assert blocks(page) == ["Title", "Lead.", "Monday", A, "Tuesday", B]


def test_recognizes_sibling_header_and_main_role():
    assert blocks(f"{LINKS}<div><header><h1>Title</h1></header><p>{A}</div>") == [
        "Title",
        A,
    ]
    assert blocks(
        f'<div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div><div role="main"><p>Hi.</div>'
    ) == ["Hi."]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_prefers_short_article_over_unmarked_boilerplate(tag):
    page = f"<div>{LINKS}</div><div>{BOILERPLATE_TEXT}</div><{tag}><h1>Title</h1><p>Hi.</{tag}><div>{BOILERPLATE_TEXT}"
    assert blocks(page) == blocks(f"<div>{page}</div>") == ["Title", "Hi."]


def test_extracts_article_without_paragraph_tags_or_with_separate_lead():
    page = f"<div>{BOILERPLATE_TEXT}</div><div><h1>Title</h1>One.<br><br>Two.</div><div>{BOILERPLATE_TEXT}</div>"
    assert blocks(page) == ["Title", "One.", "Two."]
    page = f"{LINKS}<div><div><h1>Title</h1><p>Lead.</div><div><p>{A}<p>{B}</div></div>"
    assert blocks(page) == ["Title", "Lead.", A, B]


def test_preserves_lead_and_short_body_after_navigation():
    page = (
        f"<div><nav>{LINKS}</nav><div><h1>Title</h1><p>{B}</div><div><p>{A}</div></div>"
    )
    assert blocks(page) == ["Title", B, A]


def test_site_name_in_banner_is_not_used_as_headline():
    banner = f'<div class="banner"><h1>Site</h1><p>{BOILERPLATE_TEXT}</div>'
    assert blocks(f"{banner}<div><h1>Title</h1><p>Hi.</div>") == ["Title", "Hi."]


def test_extracts_all_sections_of_multipart_article():
    parts = f'<div class="part"><p>{A}<p>{B}<p>{C}</div>{LINKS}<div class="part"><p>{D}</div>'
    assert blocks(f"<div>{LINKS}</div><div><h1>Title</h1>{parts}</div>") == [
        "Title",
        A,
        B,
        C,
        D,
    ]
    sections = (
        f"<header><h1>Title</h1></header><section><p>{A}<p>{B}</section><section>End"
    )
    assert blocks(f"<article>{sections}</article><div>{BOILERPLATE_TEXT}</div>") == [
        "Title",
        A,
        B,
        "End",
    ]


def test_preserves_lists_tables_quotes_and_links_in_article():
    inner_html = "<ul><li>one<li>two</ul><table><tr><th>x<td>1</table><blockquote>said</blockquote>"
    page = f'<div><p>{A} <a href="/">see here</a></p>{inner_html}<p><a href="/">source</a><p>{B}</div>'
    assert blocks(page) == [
        f"{A} see here",
        "one",
        "two",
        "x",
        "1",
        "said",
        "source",
        B,
    ]


def test_decodes_entities_and_normalizes_whitespace_and_line_breaks():
    page = "<p> a&amp;b\n &#233;&lt;i&gt; wo<b>rd</b>&nbsp;x<br>y<br> <br>z<script>'</p>'</script>"
    assert blocks(page) == ["a&b é<i> word x y", "z"]


def test_composite_density_matches_formula():
    node = Node("div", 0, 0, chars=100, link_chars=20, tags=5, links=2)
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(20 * math.log(5 * 2.5, base))


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert blocks("<p><b>some words" * 20_000) == ["some words"] * 20_000


HTML_FRAGMENTS = "<p> </p> <div> </div> <a\thref> </a> <li> <td> <b> </b> <nav> <h1> </h2> <![x[ <!-- &#0;"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(" "), "<article>", "<main>", "<svg/>", "<", "x "]
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "bare"),
        (None, "bare"),
    ]
    pages_df = make_documents_df(spark, rows, clashing=True)
    result_df = extract_main_text(pages_df, html_col="text")
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert values(result_df, "doc_id", "text") == [(1, ""), (2, ""), (3, ""), *rows[3:]]
    assert extract_main_text(pages_df.limit(0), html_col="text").count() == 0


def test_extracts_articles_from_sample_pages_without_shuffle(
    spark, corpus_dir, corpus_pages
):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    result_df = queries.page_texts(spark, corpus_dir)
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in corpus_pages.items()
    ]
    assert values(result_df, "page_id", "text", "n_chars") == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)
