"""Exact quantiles of groups that are too large to sort in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    percentile_approx,
    raise_error,
    rand,
    when,
)

from sunledger.operators.joins import join_summary
from sunledger.shares import repartition_by_row_count, get_rows_per_task
from sunledger.workspace import checkpoint_with_size

_ACCURACY = 2000
# Splits are hash-partitioned, so each task needs several of them for the load to be balanced.
_SPLITS_PER_TASK = 8


def approx_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    accuracy: int = _ACCURACY,
) -> DataFrame:
    """Compute a lower and an upper bound for each quantile in ``levels``, per group.

    Each non-key column becomes an array of alternating lower and upper bounds. The bounds come
    from a quantile sketch and are wider than its guaranteed rank error of 1 / ``accuracy``. A task
    that sketches many groups sorts all its rows first, so the input is repartitioned to give each
    task a bounded number of rows instead of a whole input split. ``df`` is read twice.
    """
    margin = 3 / accuracy
    bound_levels = [
        bound_level
        for level in levels.values()
        for bound_level in (max(level - margin, 0.0), min(level + margin, 1.0))
    ]
    measures = [name for name in df.columns if name not in keys]
    sketches = [
        percentile_approx(name, bound_levels, accuracy).alias(name) for name in measures
    ]
    return _repartition_groups(df, keys).groupBy(*keys).agg(*sketches)


def _repartition_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by group, salting only large groups so that small ones need a single sketch."""
    sizes = checkpoint_with_size(df.groupBy(*keys).agg(count("*").alias("_size")))
    row_count = sizes.agg(F.sum("_size")).first()[0] or 0
    num_splits = col("_size") * _SPLITS_PER_TASK / get_rows_per_task(df.sparkSession)
    salted = join_summary(df, sizes, keys).withColumn(
        "_piece", floor(rand(0) * num_splits)
    )
    return repartition_by_row_count(
        salted.drop("_size"), *keys, "_piece", row_count=row_count
    ).drop("_piece")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    accuracy: int = _ACCURACY,
    *,
    sketched: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, one column per level, interpolated at level * (n - 1).

    Each quantile is first bounded with ``approx_quantile_bounds``, unless precomputed bounds are
    passed as ``sketched``. Another pass keeps the distinct values within the bounds and aggregates
    each range outside them to a count, min and max. ``accuracy`` therefore controls how much data
    is sorted, not the precision of the result. Groups with only null values are omitted.
    """
    value = col(column)
    non_null_df = df.filter(value.isNotNull()).select(*keys, column)
    if sketched is None:
        sketched = approx_quantile_bounds(non_null_df, keys, levels, accuracy)
    bounds_df = sketched.select(*keys, value.alias("edges"))
    bounds = [
        (col("edges")[2 * i], col("edges")[2 * i + 1]) for i in range(len(levels))
    ]
    in_bounds = reduce(operator.or_, [value.between(low, high) for low, high in bounds])
    bucket_index = reduce(
        operator.add, [(value > high).cast("int") for _, high in bounds]
    )

    window = Window.partitionBy(*keys)
    buckets = (
        join_summary(non_null_df, bounds_df, keys)
        .groupBy(
            *keys, bucket_index.alias("passed"), when(in_bounds, value).alias("kept")
        )
        .agg(
            count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        .withColumn("last", F.sum("n").over(window.orderBy("low")) - 1)
        .withColumns(
            {"first": col("last") - col("n") + 1, "total": F.sum("n").over(window)}
        )
    )
    return buckets.groupBy(*keys).agg(
        *[_interpolate_quantile(level).alias(name) for name, level in levels.items()]
    )


def _interpolate_quantile(level: float) -> Column:
    position = (col("total") - 1) * level
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _value_at(position: Column) -> Column:
    value = (
        when(position == col("first"), col("low"))
        .when((position == col("last")) | (col("low") == col("high")), col("high"))
        .otherwise(raise_error("a quantile fell outside its bracket"))
    )
    return F.max(when(position.between(col("first"), col("last")), value))
