"""Tests for exact deduplication and the Bloom filters it uses."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import explode, expr

from sunledger.llm.bloom import (
    BYTES_PER_WORD,
    BloomFilter,
    bloom_semi_join,
    bloom_anti_join,
)
from sunledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from sunledger.operators.joins import BROADCAST_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, plan_of, collect_sorted


def session_with_word_budget(spark, max_words: int):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, max_words * BYTES_PER_WORD)
    return session


def test_keeps_largest_id_per_text_and_treats_null_as_empty(spark):
    docs = documents(spark, ["a", "A", "a", None, "", "a "])
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs, "digest", "keep_id")
    )
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_digest_covers_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, "z" * 10**6 + "a", "z" * 10**6 + "b"]
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            find_exact_duplicates(documents(spark, texts)), "doc_id", "text_sha256"
        )
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    docs = make_df(spark, "doc_id long, text string", rows * 2)
    actual = collect_sorted(
        find_exact_duplicates(docs).distinct(),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == [(1, 1, 6, True), (None, 1, 6, False), (None, None, 2, True)]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(docs, "row", "digest", "bloom_word")
    )
    assert collect_sorted(deduped_df) == [
        (1, "a", *["mine"] * 4),
        (None, "b", *["mine"] * 4),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_plans_have_no_python_udfs(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id % 2) AS text")
    for plan in map(
        plan_of, (find_exact_duplicates(docs), drop_exact_duplicates(docs))
    ):
        assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("max_words, most_false_hits", [(1 << 21, 300), (7, 10_000)])
def test_bloom_filter_detects_groups_of_any_size_even_when_capped(
    spark, max_words, most_false_hits
):
    spark = session_with_word_budget(spark, max_words)
    duplicates_df = spark.range(2, 300).select(
        explode(expr("array_repeat(-id, int(id))"))
    )
    keys_df = spark.range(10_000).union(duplicates_df)
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, "id").split(
        keys_df, "id"
    )
    assert unique_df.filter("id < 0").count() == 0
    assert candidates_df.filter("id >= 0").count() <= most_false_hits
    assert BloomFilter.of_repeats(keys_df, "id").words.count() <= max_words


def test_detects_duplicate_pairs_within_and_across_partitions(spark):
    def count_false_negatives(keys_df):
        return BloomFilter.of_repeats(keys_df, "key").split(keys_df, "key")[1].count()

    even_row_gap_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "id % 2000 AS key"
    )
    aligned_partitions_df = spark.range(0, 4000, numPartitions=2).selectExpr(
        "id % 2000 AS key"
    )
    assert (
        count_false_negatives(even_row_gap_df)
        == count_false_negatives(aligned_partitions_df)
        == 0
    )


def test_first_pass_shuffles_few_records_and_two_probes_per_task_for_hot_key(spark):
    def get_shuffle_metrics(key_expr: str) -> tuple[int, int]:
        keys_df = session.range(0, 90_000, numPartitions=4).selectExpr(
            f"{key_expr} AS key"
        )
        words_df = BloomFilter.of_repeats(keys_df, "key").words
        words_df.collect()
        node = words_df._jdf.queryExecution().executedPlan()
        exchange_metrics = []
        while node.children().nonEmpty():
            node = node.children().head()
            exchange_metrics += [node.metrics()] * (node.nodeName() == "Exchange")
        (metrics,) = exchange_metrics
        return (
            metrics.apply("shuffleRecordsWritten").value(),
            metrics.apply("dataSize").value(),
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    num_records, num_bytes = get_shuffle_metrics("id")
    assert num_records <= 48 and num_bytes < 9 * 90_000
    num_records, num_bytes = get_shuffle_metrics("id % 1")
    assert num_records == 4 and num_bytes < 500


def test_higher_broadcast_limit_reduces_false_positives(spark):
    def count_false_positives(max_words: int) -> int:
        session = session_with_word_budget(spark, max_words)
        bloom_filter = BloomFilter.of_keys(session.range(-5000, 0), "id")
        return bloom_filter.split(session.range(10_000), "id")[0].count()

    assert count_false_positives(50) > 9000 and count_false_positives(2500) < 200


def test_bloom_joins_are_exact_with_saturated_filter(spark):
    spark = session_with_word_budget(spark, 1)
    df = spark.range(200)
    keys_df = spark.range(0, 200, 2)
    assert collect_sorted(bloom_semi_join(df, keys_df, "id")) == collect_sorted(keys_df)
    assert collect_sorted(bloom_anti_join(df, keys_df, "id")) == collect_sorted(
        spark.range(1, 200, 2)
    )
