"""Test the min-cut solver against brute force, and main text extraction on synthetic pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_clashing_columns
from tillhouse.llm.html_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from tillhouse.llm.min_cut import solve_min_cut
from tillhouse.llm.queries import read_table

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town stood in water up to its doors."
SECOND_PARAGRAPH = "Engineers expect the level to fall by Friday, provided that no more rain comes down."
COMMENT_TEXT = (
    "I have lived here for forty years and nobody ever listens to what we have to say. "
    * 3
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Not yet.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nNot yet.\n\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COOKIE_NOTICE = (
    "We use cookies to improve your experience. By continuing you accept them."
)
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
COMMENT_HTML = f"<b>Ann</b><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p>"
TEASER_HTML = f'<h2><a href="/next">Drought</a></h2><p>{COMMENT_TEXT}</p>'


def repeat_element(tag, content):
    return f"<{tag}>{content}</{tag}>" * 9


LAYOUTS = {
    "long thread": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{repeat_element('div', COMMENT_HTML)}</div>",
    "thread under a lesser headline": f"<div>{H2_ARTICLE_HTML}</div><ol>{repeat_element('li', COMMENT_HTML)}</ol>",
    "announced thread": f"<div>{ARTICLE_HTML}<h3>9 Comments</h3>{repeat_element('p', COMMENT_TEXT)}</div>",
    "nested articles": f"<article>{ARTICLE_HTML}<section>{repeat_element('article', COMMENT_HTML)}</section></article>",
    "sibling articles": f"<main><article>{ARTICLE_HTML}</article>{repeat_element('article', COMMENT_TEXT)}</main>",
    "teasers": f"<div>{repeat_element('div', TEASER_HTML)}</div><div>{ARTICLE_HTML}</div>",
    "qualified names": f"""<div class="with-sidebar"><article class="post category-social">{ARTICLE_HTML}
        </article></div><footer>{repeat_element("p", COMMENT_TEXT)}</footer>""",
    "lesser headline in a form": f"""<form><nav>{NAV_LINKS_HTML}</nav><article><header><h2>Flood</h2>
        </header><p>{FIRST_PARAGRAPH}<p>Not yet.<p>{SECOND_PARAGRAPH}</article></form>""",
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under weather.</footer></article><section id="comments"><h2>Comments</h2>
        <article><div class="content"><p>{COMMENT_TEXT}</p></div></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer><p>{COOKIE_NOTICE}</p></footer>""",
    "named": f"""<div class="cookieBar">{COOKIE_NOTICE}</div><div class="page has-sidebar">
        <div class="top-menu">{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}<div class="ad_slot">{COOKIE_NOTICE}
        </div><form><label>Your address</label><input><button>Send</button></form></div>
        <div class="sidebar"><p>{COOKIE_NOTICE}</p></div></div>""",
    "unmarked": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{COOKIE_NOTICE}</div><div class="x3">
        {ARTICLE_HTML}</div><div class="x4"><div><b>Ann</b><p>{COMMENT_TEXT}</p></div><div><b>Bo</b>
        <p>So true.</p></div></div><div class="x5">&copy; The Gazette. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>Not yet.<br> <br>{SECOND_PARAGRAPH}
        <tr><td colspan=2><a href="/a">About</a> | <a href="/b">Contact</a></table>""",
    "wrapped": f"""<form id="page"><nav>{NAV_LINKS_HTML}</nav><article><header><h1><a href="/f">Flood</a>
        </h1></header><div><p>{FIRST_PARAGRAPH}<aside>{COOKIE_NOTICE}</aside><p>Not<br>yet.</div><div><p>{SECOND_PARAGRAPH}
        </div></article></form>""",
}


@pytest.fixture(scope="module")
def trained_weights(spark, sample_folder):
    return fit_block_weights(read_table(spark, sample_folder, "pages"))


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    optimal_labels = min(product([False, True], repeat=7), key=compute_cost)
    assert tuple(solve_min_cut(node_scores, edges)) == optimal_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, trained_weights):
    head = '<head><title>Flood</title><style>p {}</style><script>x = "<p>no</p>"</script></head>'
    html = f"<!DOCTYPE html><html>{head}<body class='no-sidebar'>{LAYOUTS[layout]}</body></html>"
    assert main_text(html) == main_text(html, trained_weights) == ARTICLE_TEXT


def test_article_sections_and_glossaries_are_not_treated_as_comments():
    terms = repeat_element("div", f"<b>Levee</b><p>{SECOND_PARAGRAPH}")
    sections = repeat_element("div", f"<h2>Day</h2><p>{FIRST_PARAGRAPH}")
    html = f"<article>{ARTICLE_HTML}{terms}<h2>Comments from the mayor</h2>{sections}</article>"
    blocks = [
        ARTICLE_TEXT,
        *["Levee", SECOND_PARAGRAPH] * 9,
        "Comments from the mayor",
        *["Day", FIRST_PARAGRAPH] * 9,
    ]
    assert main_text(html) == "\n\n".join(blocks)


def test_handles_inline_markup_entities_lists_and_hidden_text(trained_weights):
    html = f"""<article><h2>Fish &amp; chips&#33;</h2><p>Un<b>believ</b>able  <a href=x>value</a>,
        &lt;honestly&gt;<span hidden>no</span><!-- no --><i style="display: none">no</i></p>
        <ul><li>cod<li>salt</ul><table><tr><td>1<td>2</table><p>{FIRST_PARAGRAPH}</article>"""
    blocks = [
        "Fish & chips!",
        "Unbelievable value, <honestly>",
        "cod",
        "salt",
        "1",
        "2",
        FIRST_PARAGRAPH,
    ]
    assert main_text(html, trained_weights).split("\n\n") == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> <![ <!-- <a> > &# x <li> <td> <br>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments) + "&#" + "9" * 5000), str)


def test_handles_edge_case_pages_and_clashing_columns(spark):
    long_html = "<div>" * 5000 + "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, NAV_LINKS_HTML),
        (None, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, long_html),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_main_text(
        pages_df.withColumn("TEXT", pages_df["html"]), fit_block_weights(pages_df)
    )
    expected_texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert [(row.text, row.n_chars) for row in extracted_df.collect()] == [
        (t, len(t)) for t in expected_texts
    ]


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], "page_id long, html string")
    assert fit_block_weights(pages_df) == pytest.approx(DEFAULT_WEIGHTS)
    assert extract_main_text(pages_df).collect() == []
