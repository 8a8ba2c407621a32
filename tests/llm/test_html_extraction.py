from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest

from covermill.llm import queries
from covermill.llm.html.dom import read_page
from covermill.llm.html.extraction import (
    extract_main_text,
    label_by_markup,
    predict_main_texts,
    train_extractor,
)
from covermill.llm.html.starter_pages import generate_synthetic_pages
from covermill.llm.html.tree_model import FEATURE_COUNT, Forest, TreeModel
from tests.helpers import assert_rows, frame, sample_tables
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

# All pages in this file, including their notices and comments, are synthetic test data.
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 70)
STORY = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
STORY_TEXT = f"A title\n{FIRST}\nYes.\n{SECOND}"
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
LAYOUTS = {
    "bare": STORY,
    "semantic": f"<header>Site name</header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{REMARK}</p></article></section></main>"
    f"<aside><p>{REMARK}</p></aside><footer>All rights reserved.</footer>",
    "named divs": f"<div id=cookieNotice>We use cookies to improve this site.</div><div class=top-menu>{MENU}</div>"
    f"<div class='wrap'><div class='post-body'>{STORY}</div><div class='right sidebar'><p>{REMARK}</div></div>"
    f"<div class=user-comments><div class=comment><p>{REMARK}</p></div></div><div id=footer>Imprint and terms</div>",
    "meaningless names": f"<div class=x1>{MENU}</div><div class=k9>{STORY}</div><div class=z3>{MENU}</div>",
    "intruders": f"<article>{STORY}<div class=ad>Buy this now, it is cheap.</div><aside>{MENU}</aside>"
    f"<form><label>Your address</label><input></form><div class=comments><p>{REMARK}</p></div></article>",
    "unnamed comments": f"<div>{MENU}</div><div>{STORY}</div><div><h3>Two replies</h3>"
    f"{f'<div><a href=/u>reader</a><p>{REMARK[:200]}</p></div>' * 2}</div><div>Made by a small team</div>",
    "roles": f"<div role=banner>Site name</div><div role=main>{STORY}</div><div role=dialog><p>{REMARK}</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td class=ads>Buy this now.</table>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        label_by_markup(
            queries.read_corpus_table(spark, sample_tables("sf0.01"), "pages")
        )
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p> a&amp;b&#233;&lt;p&gt; \n c<b>d</b><br>e<p>f", ["a&bé<p> cd e", "f"]),
        (
            '<script>var t="</p>";</SCRIPT>a<style>p{}</style><!-- <p>b -->c<title>d</title>',
            ["ac"],
        ),
        ('<div title="a>b">1 < 2<p><b>c</div>d</b></p>', ["1 < 2", "c", "d"]),
        (
            "<p>a<span hidden>b</span><button><div>c</div></button><svg/>d<div style='display: none'><p>e</div>",
            ["ad"],
        ),
        ("a<hr>b<p class='open", ["a", "b"]),
        ("&#" + "9" * 5_000 + ";<!-- open", ["�"]),
    ],
    ids=range(6),
)
def test_parsed_text_blocks_match_browser_rendering(source, blocks):
    assert [node.text for node in read_page(source) if node.text] == blocks


def test_marginals_and_gradients_match_enumeration():
    rng = np.random.default_rng(3)
    parent = np.array([0, 0, 0, 1, 1, 3, 6])
    depth = np.array([0, 1, 1, 2, 2, 3, 0])
    forest = Forest(parent, depth, rng.integers(0, 2, 7), np.arange(7), np.arange(7))
    model = TreeModel(rng.normal(size=FEATURE_COUNT), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(itertools.product([0, 1], repeat=7)))
    edge_counts = np.zeros((len(labellings), 2, 2, 2))
    for node in range(1, 6):
        edge_counts[
            np.arange(len(labellings)),
            forest.edge_kind[node],
            labellings[:, parent[node]],
            labellings[:, node],
        ] += 1
    unnormalized_probs = np.exp(
        labellings @ model.weights[:7]
        + (edge_counts * model.potentials).sum(axis=(1, 2, 3))
    )
    assert model.marginals(forest) == pytest.approx(
        unnormalized_probs @ labellings / unnormalized_probs.sum()
    )
    assert model.gradients(forest, labellings[37])[1] == pytest.approx(
        np.average(edge_counts, 0, unnormalized_probs) - edge_counts[37]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert predict_main_texts(model, [read_page(LAYOUTS[layout])]) == [STORY_TEXT]


def test_accuracy_on_held_out_synthetic_pages(model):
    sources, expected = zip(*generate_synthetic_pages(1_100)[800:])
    actual = predict_main_texts(model, list(map(read_page, sources)))
    assert sum(a == b for a, b in zip(actual, expected)) >= 0.9 * len(expected)


def test_handles_edge_case_rows(spark, model):
    paragraphs = [generate_text(seed, 20) for seed in range(5_000)]
    expected = [
        *[
            (None, ""),
            ("", ""),
            ("<html><nav><a>Home</a></nav>", ""),
            (FIRST, FIRST),
            *[(STORY, STORY_TEXT)] * 2,
        ],
        ("<div>" * 5_000 + STORY, STORY_TEXT),
        (f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n".join(paragraphs)),
    ]
    pages = with_conflicting_columns(
        frame(spark, "html string", [row[:1] for row in expected]), "text"
    )
    assert_rows(extract_main_text(pages, model).select("html", "text"), expected)
    assert preserves_conflicting_columns(extract_main_text(pages, model))


def test_trains_on_synthetic_pages_when_input_is_empty(spark):
    empty_df = label_by_markup(frame(spark, "html string", []))
    assert_rows(extract_main_text(empty_df, train_extractor(empty_df, starters=20)), [])


def test_query_extracts_every_article(spark):
    def build_expected_row(page_id, url, **page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return page_id, url, text, len(text)

    actual = queries.page_main_texts(spark, sample_tables("sf0.1"))
    assert_rows(
        actual, [build_expected_row(**page) for page in sample_rows("pages", "sf0.1")]
    )
