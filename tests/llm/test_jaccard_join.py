"""Tests for the shingle-based Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import jaccard_join
from sunledger.llm.count_tree import merge_similar_clusters
from sunledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1, max_size=90),
    st.sampled_from([40, 75, 100]),
)
def test_count_tree_finds_all_similar_pairs(token_sets, percent):
    edges = [
        (i, j)
        for i, j in combinations(range(len(token_sets)), 2)
        if 100 * len(token_sets[i] & token_sets[j])
        >= percent * len(token_sets[i] | token_sets[j])
    ]
    expected = brute_force.components(range(len(token_sets)), edges)
    token_arrays = [np.array(sorted(tokens), np.uint64) for tokens in token_sets]
    actual = merge_similar_clusters(token_arrays, percent, np.arange(len(token_sets)))
    assert dict(enumerate(actual.tolist())) == expected


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = {
        1: "a b c d e f g",
        2: "A  b\tc\nd e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
        5: "one two",
        6: " ONE two ",
        7: "two one",
        8: "É",
        9: "é",
    }
    assert collect_sorted(find_near_duplicate_clusters(documents(spark, texts))) == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 3),
        (4, 3, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 9),
    ]


@pytest.mark.parametrize(
    "chunk_rows, sampling_step", [(256, 10**9), (6, 10**9), (40, 3)]
)
def test_dense_clusters_chains_and_shared_passages(
    harsh_spark, monkeypatch, chunk_rows, sampling_step
):
    monkeypatch.setattr(jaccard_join, "_SAMPLING_STEP", sampling_step)
    base_text = words(90, 1)
    passage = words(60, 2)
    chain = words(300, 3)
    long_text = words(30_000, 4)
    texts = [
        replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(120)
    ] + [base_text] * 60
    texts += [passage + words(5 + seed % 20, 100 + seed) for seed in range(80)]
    texts += [chain[start : start + 80] for start in range(0, 200, 9)]
    texts += [
        long_text,
        replace_random_words(long_text, 700, 5),
        replace_random_words(long_text, 1200, 6),
    ]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicate_clusters(
        documents(harsh_spark, texts), chunk_rows=chunk_rows
    )
    assert collect_sorted(result_df) == brute_force.cluster_by_shingles(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("width, percent", [(1, 75), (2, 30), (1, 100)])
def test_dense_overlaps_with_custom_width_and_threshold(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_SAMPLING_STEP", 11)
    texts = {
        doc_id: " ".join(words(3 + doc_id % 9, doc_id, vocabulary=16))
        for doc_id in range(250)
    }
    result_df = find_near_duplicate_clusters(
        documents(spark, texts), width, percent, chunk_rows=20
    )
    assert collect_sorted(result_df) == brute_force.cluster_by_shingles(
        texts, width, percent
    )


def test_dedup_preserves_columns_null_ids_and_null_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (None, "a b"), (3, None), (4, None)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "tag", "component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id") == [(1,), (1,), (3,), (4,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
