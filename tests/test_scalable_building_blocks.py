"""Tests that skew-handling operators match their single-task reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from sunledger.operators.joins import broadcast_if_small, join_summary, join_summaries
from sunledger.operators.quantiles import exact_quantiles
from sunledger.operators.series import with_next, with_position, with_previous
from tests.support import at, make_df, plan_of, collect_sorted


def series_window():
    return Window.partitionBy("series").orderBy("time")


@pytest.fixture(scope="module")
def ragged(spark):
    """Return irregular time series with dense periods, single-row weeks, long gaps, nulls and a one-row series."""
    rng = random.Random(1)
    steps_by_series = {
        1: rng.sample(range(4000), 900),
        2: rng.sample(range(90_000), 60),
        3: [7],
    }
    rows = [
        (series, at(30 * step), rng.choice([None, rng.random()]))
        for series, steps in steps_by_series.items()
        for step in steps
    ]
    return make_df(spark, "series long, time timestamp_ntz, value double", rows)


def test_previous_and_next_cross_block_boundaries(ragged):
    row_struct = struct("time", "value")
    for operator, window_fn in [(with_previous, lag), (with_next, lead)]:
        expected_df = ragged.select("*", window_fn(row_struct).over(series_window()))
        assert collect_sorted(
            operator(ragged, ["series"], "time", ["time", "value"])
        ) == collect_sorted(expected_df)


def test_position_matches_row_number_over_full_series(ragged):
    series_length = count("*").over(Window.partitionBy("series"))
    expected_df = ragged.select("*", row_number().over(series_window()), series_length)
    assert collect_sorted(with_position(ragged, ["series"], "time")) == collect_sorted(
        expected_df
    )


def test_series_operators_work_without_keys(ragged):
    single_series_df = ragged.filter("series = 2").drop("series")
    assert collect_sorted(with_position(single_series_df, [], "time"), "position") == [
        (n,) for n in range(1, 61)
    ]
    assert (
        with_next(single_series_df, [], "time", ["time"]).filter("next IS NULL").count()
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_summary_matches_plain_join_with_and_without_broadcast(
    spark, harsh_spark, how
):
    for session, strategy in [
        (spark, "BroadcastHashJoin"),
        (harsh_spark, "SortMergeJoin"),
    ]:
        df = session.range(200).select(
            "id", greatest(col("id") % 9, lit(4)).alias("key")
        )
        summary_df = make_df(
            session, "key long, label string", [(4, "hot"), (5, "cold"), (99, "idle")]
        )
        joined_df = join_summary(df, summary_df, ["key"], how)
        assert strategy in plan_of(joined_df)
        assert collect_sorted(joined_df) == collect_sorted(
            df.join(summary_df, "key", how)
        )


@pytest.mark.parametrize("payload", ["id", "'the same in every row' AS text"])
def test_join_summary_spreads_hot_key_across_partitions_without_broadcast(
    harsh_spark, payload
):
    df = harsh_spark.range(0, 3000, numPartitions=12).selectExpr(
        payload, "id * 0 AS key"
    )
    joined_df = join_summary(df, make_df(harsh_spark, "key long", [(0,)]), ["key"])
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_join_summary_splits_only_hot_keys(harsh_spark):
    df = harsh_spark.range(3000).selectExpr("id", "if(id < 2000, 0, id % 50) AS key")
    joined_df = join_summary(df, harsh_spark.range(50).toDF("key"), ["key"])
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert collect_sorted(partition_counts_df.filter("count > 1"), "key") == [(0,)]


def test_join_summary_supports_self_join_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(4).select("id", (col("id") % 2).alias("key"))
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert collect_sorted(joined_df, "count") == [(2,)] * 4


def test_broadcast_depends_on_row_count_bound(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(spark.range(5), 5), "id")
    )
    assert "SortMergeJoin" in plan_of(
        df.join(broadcast_if_small(spark.range(5), 10**9), "id")
    )


def test_join_summaries_keeps_unmatched_keys(spark):
    left_df = make_df(spark, "key int, a string", [(1, "x"), (2, "y")])
    right_df = make_df(spark, "key int, b double", [(2, 0.5)])
    assert collect_sorted(join_summaries(left_df, right_df, keys=["key"])) == [
        (1, "x", None),
        (2, "y", 0.5),
    ]


@pytest.mark.parametrize("accuracy", [20, 2000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.normal(size=5001),
        "half zeros": np.concatenate([np.zeros(1500), rng.exponential(size=1500)]),
        "few values": rng.integers(0, 3, size=1000).astype(float),
        **{f"{size} rows": rng.normal(size=size) for size in (1, 2, 3, 4, 10)},
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        spark, "name string, value double", [*rows, ("all null", None)]
    ).repartition(5)
    levels = {"lowest": 0.0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "highest": 1.0}

    actual = exact_quantiles(df, ["name"], "value", levels, accuracy).collect()

    assert {row.name for row in actual} == set(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(levels.values())), 1e-12
        )
