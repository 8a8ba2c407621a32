from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from covermill.llm import equivalent_sql, queries
from covermill.llm.jaccard import join
from covermill.llm.jaccard.join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from covermill.llm.jaccard.regions import Region, SetBatch
from covermill.llm.jaccard.shingles import ShingleSets
from tests.helpers import assert_rows, fail_first_attempt, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

TINY_TASKS = SimilarityConfig(task_shingles=200, task_bundles=600)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def brute_force_links(sets):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


def connected_components(node_count, links):
    component_ids = list(range(node_count))
    for pair in links:
        low, high = sorted(component_ids[node] for node in pair)
        component_ids = (
            component_ids
            if low == high
            else [low if label == high else label for label in component_ids]
        )
    return component_ids


def assert_groups(docs, texts, config=SimilarityConfig()):
    sets = list(map(shingles, texts))
    component_ids = connected_components(len(sets), brute_force_links(sets))
    expected = [
        (
            i,
            len(shingle_set),
            component_ids[i],
            sets.index(shingle_set) if shingle_set else i,
        )
        for i, shingle_set in enumerate(sets)
    ]
    assert_rows(near_duplicate_groups(docs, config), expected)


def assert_pairs(docs, texts, config):
    sets = list(map(shingles, texts))
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    expected = {
        tuple(sorted((canonical_ids[i], canonical_ids[j])))
        for i, j in brute_force_links(sets)
        if canonical_ids[i] != canonical_ids[j]
    }
    assert_rows(similar_pairs(docs, config), expected)


def generate_near_duplicate_texts():
    """Generate variants of shared base texts with varying edit counts, including long edit chains and shared footers."""
    rng, texts = random.Random(7), []
    cluster_specs = [(120, 90, 1), (70, 80, 2), (40, 30, 1), (9, 6, 1), (300, 20, 6)]
    for cluster_id, (word_count, variant_count, max_edits) in enumerate(cluster_specs):
        variants = [words(cluster_id, word_count)]
        for _ in range(variant_count):
            variant = list(
                rng.choice(variants[-2:] if cluster_id % 2 else variants[:3])
            )
            for index in rng.sample(range(word_count), rng.randint(0, max_edits)):
                variant[index] = rng.choice(["X", "y", str(rng.random())])
            variants.append(variant)
        texts += [
            " ".join(variant + words("footer", rng.choice([0, 0, 8])))
            for variant in variants
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b c d",
        "É",
        "é",
        *[texts[5]] * 70,
    ]
    rng.shuffle(texts)
    return texts


def build_space(sets, all_links):
    bundles = [sorted(shingle_set) for shingle_set in sets]
    columns = {
        "size": list(map(len, sets)),
        "bundles": bundles,
        "weights": [[1] * len(shingle_set) for shingle_set in sets],
    }
    return SetBatch(pa.record_batch(columns), 80, all_links)


@pytest.mark.parametrize("first", [0, 1, 200])
def test_shingle_counts_are_correct_for_sliced_batches(first):
    texts = [text or "" for text in generate_near_duplicate_texts()]
    actual = ShingleSets.of(pa.array([text.encode() for text in texts])[first:], 5)
    assert actual.sizes.tolist() == [len(shingles(text)) for text in texts[first:]]


@pytest.mark.parametrize("seed", range(12))
def test_recursive_splits_preserve_all_links(seed):
    rng = random.Random(seed)
    sets = [frozenset(range(30))]
    for _ in range(250):
        sets.append(
            rng.choice(sets[-(1 + seed * 9) :])
            ^ set(rng.sample(range(1, 60), rng.randint(1, 9)))
        )
    inner_count = 251 if seed % 2 else 120
    region = Region(
        np.array(rng.sample(range(inner_count), inner_count)),
        np.arange(inner_count, len(sets)),
        False,
    )
    expected = [pair for pair in brute_force_links(sets) if pair[0] < inner_count]
    all_links, spanning_links = (
        np.sort(np.hstack(list(build_space(sets, mode).join(region))).T).tolist()
        for mode in (True, False)
    )
    assert sorted(map(tuple, all_links)) == expected
    assert connected_components(len(sets), spanning_links) == connected_components(
        len(sets), expected
    )


def test_dense_cluster_emits_about_one_link_per_member():
    sets = [frozenset([*range(50), 100 + member]) for member in range(5_000)]
    links = np.hstack(
        list(
            build_space(sets, all_links=False).join(
                Region(np.arange(5_000), np.arange(0), False)
            )
        )
    )
    assert links.shape[1] < 5_200 and len(np.unique(links)) == 5_000


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), TINY_TASKS], ids=["in one task", "across tasks"]
)
def test_groups_match_brute_force(spark, similarity):
    assert_groups(
        with_conflicting_columns(documents(spark, generate_near_duplicate_texts())),
        generate_near_duplicate_texts(),
        similarity,
    )


def test_pairs_match_brute_force(spark, nothing_is_small):
    assert_pairs(
        documents(spark, generate_near_duplicate_texts()),
        generate_near_duplicate_texts(),
        TINY_TASKS,
    )


@pytest.mark.parametrize("most_edits", [2, 5])
def test_large_sparse_cluster_splits_across_tasks_with_bounded_replication(
    spark, monkeypatch, most_edits
):
    rng = random.Random(1)
    texts = []
    original_split = join._split
    member_counts = []
    for member in range(900):
        variant = words(member % 3 > 0, 130)
        for index in rng.sample(range(130), rng.randint(1, most_edits)):
            variant[index] = rng.choice("xyz")
        texts.append(" ".join(variant))

    def split_spy(members, *args):
        links, subregions = original_split(members, *args)
        member_counts.append(members.count())
        return links, subregions

    monkeypatch.setattr(join, "_split", split_spy)
    assert_groups(documents(spark, texts), texts, SimilarityConfig(task_sets=64))
    assert 0 < sum(member_counts) < 4 * len(texts)
    assert_pairs(documents(spark, texts), texts, SimilarityConfig(task_sets=64))


def test_handles_threshold_boundary_long_texts_and_task_retries(spark):
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(2, 104),
        generate_text(2, 83),
    ]
    texts += [generate_text(3, 100_000), generate_text(3, 90_000), "a " * 99_999]
    assert_groups(fail_first_attempt(documents(spark, texts)), texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 51),
        generate_text(1, 51),
        generate_text(2, 9),
        None,
        None,
        generate_text(3, 9),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, [None, 4, 4, 4, 5, 6, None]))
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, texts[1]), (4, texts[3]), (5, None), (6, None), (None, texts[6])],
    )
    assert preserves_conflicting_columns(deduplicated_df)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    assert_groups(documents(spark, texts), texts)


def test_query_matches_equivalent_sql(spark):
    tables_dir = sample_tables("sf0.01")
    actual = queries.near_duplicate_documents(spark, tables_dir)
    assert_matches_corpus_sql(
        actual, equivalent_sql.NEAR_DUPLICATE_DOCUMENTS, tables_dir, "documents"
    )
