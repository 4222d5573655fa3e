"""Test main-text extraction. The pages defined here are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stipple.llm import queries
from stipple.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from stipple.llm.min_cut import source_side
from stipple.llm.tables import read_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    cluttered,
    random_text,
    read_table_rows,
    make_table,
    write_tables,
)

FIRST, SECOND, ASIDE = (f"{random_text(seed, 40)}." for seed in range(3))
MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Yes<p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{ASIDE}</header><nav><ul>{MENU_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<footer>{ASIDE}</footer></article>
        <section id=comments><article><p>{ASIDE}</article></section></main>
        <aside>{ASIDE}</aside>""",
    "named boxes": f"""<div class="page has-sidebar"><div class=cookieNotice><p>{ASIDE}</div>
        <div class=post-body>{ARTICLE_HTML}</div><div id=side_bar><p>{ASIDE}</div></div>""",
    "bare boxes": f"""<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div>
        <div><div><a href=/>Terms</a> | <a href=/>Privacy</a></div><div>© Example</div></div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Back</a></table>",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{FIRST}</p>
        <div class=ad>{ASIDE}</div><p>Yes</p><form><label>{ASIDE}</label></form>
        <script>document.write("</p>{ASIDE}")</script><style>p {{}}</style><!-- {ASIDE} -->
        <p hidden>{ASIDE}<p style="display: none">{ASIDE}<p>{SECOND}</article>""",
    "one big form": f"<form><ul class=menu>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div></form>",
    "unmarked remarks": f"<article>{ARTICLE_HTML}</article><div><h3>Readers say</h3><p>{ASIDE}</div>",
    "misnamed wrapper": f"<div class=sidebar-left><article>{ARTICLE_HTML}</article></div><nav>{MENU_HTML}",
    "teasers": f"""<article>{ARTICLE_HTML}</article><div><article><h2><a href=/>Other</a></h2>
        <p>A short teaser.</article><article><h2><a href=/>Another</a></h2></article></div>""",
}


@pytest.fixture(scope="module", params=["prior", "learned"])
def weights(request, spark, sample_dir) -> tuple:
    if request.param == "prior":
        return PRIOR_WEIGHTS
    return fit_block_classifier(read_table(spark, sample_dir, "pages"))


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, weights):
    assert (
        extract_page_text(LAYOUTS[layout], weights)
        == f"A title\n{FIRST}\nYes\n{SECOND}"
    )


def test_ambiguous_block_is_classified_by_adjacent_blocks(weights):
    ambiguous_block = "<div>A line of middling length, with no stop</div>"
    assert "middling" not in extract_page_text(
        f"<div><ul>{MENU_HTML}</ul>{ambiguous_block}<ul>{MENU_HTML}</ul>", weights
    )
    assert "middling" in extract_page_text(
        f"<div><p>{FIRST}</p>{ambiguous_block}<p>{SECOND}</p></div>", weights
    )


def test_excludes_ad_before_long_article(weights):
    page = f"<body><div class=ad>{ASIDE}</div><article>{f'<p>{FIRST}' * 300}</article>"
    assert extract_page_text(page, weights) == "\n".join([FIRST] * 300)


def test_decodes_html_entities_and_normalises_whitespace():
    page = "<article><p> a&amp;b\n\t&lt;i&gt; <b>&#233;</b>t&eacute;<br>x&nbsp;&#x1F600;</article>"
    assert extract_page_text(page) == "a&b <i> été x 😀"


def test_classifier_learns_from_semantic_markup(spark):
    page = f"<article><p><a href=/>{FIRST}</a></article><footer><p>{ASIDE}</footer>"
    learned_weights = fit_block_classifier(
        make_table(spark, "pages", [(1, None, page)])
    )
    assert learned_weights[2] > PRIOR_WEIGHTS[2] + 0.5


def test_handles_malformed_long_and_deeply_nested_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}": "",
        FIRST: FIRST,
        f"<![bogus]><p>{FIRST}</b></div><!-- never closed": FIRST,
        f"<article>&#{'9' * 5000};": "�",
        f"{'<div><i>' * 20_000}<p>{FIRST}{'</u>' * 20_000}": FIRST,
        f"<p>{FIRST}" * 10_000: "\n".join([FIRST] * 10_000),
    }
    pages_df = cluttered(
        make_table(
            spark, "pages", [(None, None, page) for page in expected_by_page] * 2
        )
    )
    weights = fit_block_classifier(pages_df)
    actual = extract_main_text(pages_df.selectExpr("*", "1 AS text"), weights).collect()
    assert [row.text for row in actual] == list(expected_by_page.values()) * 2
    assert_extra_columns_preserved(actual[0])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.page_texts(spark, write_tables(tmp_path)).collect() == []


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- ]] <? p li td a script = ' & #x ; / x".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


@settings(deadline=None)
@given(st.data())
def test_min_cut_finds_minimum_cost_labelling(data):
    cost_strategy = st.integers(0, 9)
    terminals = data.draw(
        st.lists(st.tuples(cost_strategy, cost_strategy), min_size=1, max_size=8)
    )
    node_strategy = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_strategy, node_strategy, cost_strategy), max_size=16)
    )

    def labelling_cost(labels: tuple) -> tuple:
        unary_cost = sum(terminal[label] for terminal, label in zip(terminals, labels))
        return unary_cost + sum(
            cost for a, b, cost in edges if labels[a] != labels[b]
        ), sum(labels)

    expected = min(product([False, True], repeat=len(terminals)), key=labelling_cost)
    assert tuple(source_side(terminals, edges)) == expected


def test_duplicate_pages_do_not_bias_classifier(spark):
    normal_page = "<nav><a href='/'>Home</a></nav><article><p>A whole sentence of text.</p></article>"
    error_page = "<article><a href='/'>Not found</a></article>"
    unique_df, duplicated_df = (
        make_table(
            spark,
            "pages",
            [
                (-1, None, normal_page),
                *((n, None, error_page) for n in range(num_copies)),
            ],
        )
        for num_copies in (1, 500)
    )
    assert fit_block_classifier(unique_df) == fit_block_classifier(duplicated_df)
