"""Train the tree model on a bounded sample of labelled pages and use it to extract the main text of all pages.

A text block is labelled 1 if it is part of the main text, and an element is labelled 1 if it contains such a block.
This lets the parent-child potentials learn to exclude everything inside menus and comment sections, even text that
looks like prose, and to include short lines between the paragraphs of an article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, xxhash64

from covermill.llm.html.dom import TEXT, Node, read_page
from covermill.llm.html.features import PageBatch, extract_name_tokens
from covermill.llm.html.starter_pages import generate_synthetic_pages
from covermill.llm.html.tree_model import TreeModel, train_tree_model
from covermill.llm.tasks import make_text_udf, utf8
from covermill.sizing import limit_fan_in
from covermill.workspace import materialize

# Tags allowed in a boilerplate-free article.
_PROSE_TAGS = frozenset([TEXT, *"blockquote h1 h2 h3 h4 h5 h6 li ol p pre ul".split()])


def _parse_pages(html_batch: pa.Array) -> list[list[Node]]:
    return [
        read_page(html_bytes.decode("utf-8", "replace"))
        for html_bytes in html_batch.to_pylist()
    ]


def _extract_article_text(nodes: list[Node]) -> str | None:
    article_indices = [i for i, node in enumerate(nodes) if node.tag == "article"]
    if len(article_indices) != 1:
        return None
    start = article_indices[0] + 1
    depth = nodes[article_indices[0]].depth
    descendants = nodes[
        start : next(
            (i for i in range(start, len(nodes)) if nodes[i].depth <= depth), len(nodes)
        )
    ]
    is_plain_prose = all(
        node.tag in _PROSE_TAGS and not extract_name_tokens(node.attributes)
        for node in descendants
    )
    if is_plain_prose and any(node.tag == "h1" for node in descendants):
        return "\n".join(node.text for node in descendants if node.text)
    return None


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``main_text``, which is null unless a page has exactly one ``article``, with an ``h1`` and only plain prose."""

    def label_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_article_text, _parse_pages(html_batch)), pa.string()
        )

    return pages.withColumn(
        "main_text",
        make_text_udf(pages.sparkSession, label_batch, "string")(utf8("html")),
    )


def sample_training_pages(
    pages: DataFrame, max_pages: int = 400, max_page_bytes: int = 128 << 10
) -> DataFrame:
    """Sample the ``max_pages`` rows with the smallest ``html`` hashes, excluding pages over ``max_page_bytes``.

    The cutoff hash is computed first so that tasks do not transfer pages that will not be sampled.
    """
    eligible = pages.filter(octet_length("html") <= max_page_bytes)
    html_hash = xxhash64("html")
    hashes = (
        limit_fan_in(eligible.select(html_hash.alias("ticket")))
        .orderBy("ticket")
        .limit(max_pages)
        .collect()
    )
    return (
        eligible.filter(html_hash <= hashes[-1].ticket if hashes else lit(False))
        .orderBy(html_hash)
        .limit(max_pages)
    )


def _label_blocks(nodes: list[Node], main_text: str) -> list[bool]:
    """Label the blocks that appear in ``main_text``. Among duplicates, prefer those closest to the longest match."""
    remaining_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    candidates = [
        i for i, node in enumerate(nodes) if node.text and remaining_counts[node.text]
    ]
    longest_idx = max(candidates, key=lambda i: len(nodes[i].text), default=0)
    labels = [False] * len(nodes)
    for i in sorted(candidates, key=lambda i: abs(i - longest_idx)):
        labels[i] = remaining_counts[nodes[i].text] > 0
        remaining_counts[nodes[i].text] -= 1
    return labels


def fit_pages(examples: Sequence[tuple[str, str]]) -> TreeModel:
    """Fit the model on ``(html, main_text)`` pairs, where ``main_text`` has one block per line."""
    if not examples:
        raise ValueError("there are no labelled pages to learn from")
    pages = [read_page(html) for html, _ in examples]
    batch = PageBatch(pages)
    in_main_text = np.concatenate(
        [_label_blocks(nodes, text) for nodes, (_, text) in zip(pages, examples)]
    )
    return train_tree_model(batch.forest(), np.minimum(batch.below(in_main_text), 1))


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 400, starters: int = 800
) -> TreeModel:
    """Train on rows selected by :func:`sample_training_pages`, plus ``starters`` synthetic pages.

    Rows with a null ``html`` or ``main_text`` are ignored. If no rows remain, only the synthetic pages are used.
    """
    sample = sample_training_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    ).collect()
    return fit_pages([*map(tuple, sample), *generate_synthetic_pages(starters)])


def train_on_markup(pages: DataFrame, max_pages: int = 400) -> TreeModel:
    """Label a sample of unlabelled pages with :func:`label_by_markup`, then run :func:`train_extractor` on it."""
    return train_extractor(
        materialize(
            label_by_markup(sample_training_pages(pages.select("html"), max_pages))
        ),
        max_pages,
    )


def predict_main_texts(
    model: TreeModel, pages: list[list[Node]], threshold: float = 0.5
) -> list[str]:
    """Return each page's blocks whose marginal probability of being content exceeds ``threshold``, one per line."""
    batch = PageBatch(pages)
    blocks_by_page = [[] for _ in pages]
    content_indices = np.flatnonzero(
        batch.is_text & (model.marginals(batch.forest()) > threshold)
    )
    for node_idx, page_idx in zip(
        content_indices.tolist(), batch.page[content_indices].tolist()
    ):
        blocks_by_page[page_idx].append(batch.texts[node_idx])
    return ["\n".join(lines) for lines in blocks_by_page]


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from the full ``html``, one block per line.

    Character references are decoded, and whitespace and ``br`` within a block collapse to a single space. Null
    pages and pages without content produce an empty string. Malformed HTML is parsed on a best-effort basis, with
    no depth limit. All rows, including duplicates, and all columns are preserved, except that an existing ``text``
    column is overwritten. No shuffle is required, and the broadcast model has a fixed size.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            predict_main_texts(
                broadcast_model.value, _parse_pages(html_batch), threshold
            ),
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract_batch, "string")(utf8("html"))
    )
