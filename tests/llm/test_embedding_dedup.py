"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from sunledger.llm import embedding_dedup
from sunledger.llm.embedding_dedup import (
    choose_lsh_params,
    find_near_duplicate_vectors,
    sketch_radius,
)
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import NAN, make_df, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("tile_rows", [1024, 16])
def test_borderline_dense_and_duplicate_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 32))
    borderline = np.repeat(centres, 5, axis=0) + 0.27 * rng.standard_normal((300, 32))
    dense_cluster = centres[0] + 0.1 * rng.standard_normal((100, 32))
    vectors = np.vstack(
        [borderline, dense_cluster, borderline[:40], [borderline[7]] * 60]
    ).astype(np.float32)
    rows = [
        (vec_id, vector.tolist(), vec_id % 7 // 5)
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), tile_rows=tile_rows
    )
    assert collect_sorted(result_df) == brute_force.vector_links(rows)


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, math.inf]]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    rows += [([1.0, 1.0], 1), ([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(vec_id, *row) for vec_id, row in enumerate(rows)]
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors_df, "node", "fingerprint", "kept")
    )
    assert collect_sorted(result_df) == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(rows))
    ]


def test_matches_scaled_vectors_and_duplicate_rows(spark):
    rows = [(1, [1e-200, 1e-200], 1), (2, [1e200, 1e200], 1), (None, [1.0, 1.0], 1)]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA.replace("float", "double"), [*rows, rows[1]]
    )
    assert collect_sorted(find_near_duplicate_vectors(vectors_df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_lsh_params_meet_target_miss_rate_at_any_scale(vectors):
    num_planes, num_tables = choose_lsh_params(vectors, 0.93, 1e-5)
    assert (1 - 0.8801**num_planes) ** num_tables < 1.1e-5
    assert vectors / 2**num_planes <= 256


def test_sketch_radius_is_smallest_that_meets_target_miss_rate():
    hamming_distances = np.random.default_rng(0).binomial(
        256, math.acos(0.93) / math.pi, 200_000
    )
    radius = sketch_radius(0.93, 0.01)
    assert (
        (hamming_distances > radius).mean()
        <= 0.01
        < (hamming_distances > radius - 1).mean()
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [1.0] * 4, 1),
        (3, [1.0, -1.0, -1.0, -1.001], 1),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), threshold=0.5
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_small_labels_use_separate_lsh_params_and_tiles_can_span_batches(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = np.random.default_rng(6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_BUCKET", 1)
    original_tiles = embedding_dedup._tiles
    captured_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda df, size: captured_dfs.append(df) or original_tiles(df, size),
    )
    centres = np.repeat(rng.standard_normal((160, 16)), 4, axis=0)
    vectors = (centres + 0.25 * rng.standard_normal(centres.shape)).astype(np.float32)
    rows = [
        (vec_id, vector.tolist(), min(vec_id // 20, 2))
        for vec_id, vector in enumerate(vectors)
    ]

    result_df = find_near_duplicate_vectors(make_df(session, VECTORS_SCHEMA, rows))

    assert collect_sorted(result_df) == brute_force.vector_links(rows)
    table_counts_df = captured_dfs[0].selectExpr("label", "size(signature)").distinct()
    assert collect_sorted(table_counts_df) == [(0, 19), (1, 19), (2, 36)]
