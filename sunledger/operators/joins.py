"""Skew-resistant joins for data dominated by a single series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sunledger.functions.columns import partition_salt
from sunledger.session import shuffle_partitions
from sunledger.workspace import (
    checkpoint_summary,
    checkpoint_with_size,
    get_checkpoint_bytes,
)

BROADCAST_SETTING = "spark.sunledger.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_NARROW_ROW_BYTES = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` rows fit within the broadcast limit.

    The size estimate assumes a few numeric columns. Larger tables get a sort-merge join hint,
    since that join can spill to disk and has no size limit.
    """
    can_broadcast = max_rows * _NARROW_ROW_BYTES <= broadcast_limit(df.sparkSession)
    return df.hint("broadcast" if can_broadcast else "merge")


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a per-series summary while avoiding partition skew.

    The summary is eagerly checkpointed to measure its size. If it fits the broadcast limit, ``df``
    is not shuffled. Otherwise rows are counted per key, and only keys that exceed the average
    partition's row count are salted. ``how`` must be ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.
    """
    summary = checkpoint_with_size(summary)
    if get_checkpoint_bytes(summary) <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(summary), list(on) or lit(True), how)

    key_hash = xxhash64(
        lit(0), *[col(name).cast(df.schema[name].dataType) for name in on]
    )
    hot_keys = broadcast(_hot_keys(df, key_hash))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = table.join(hot_keys, key_hash == col("_hot_key"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop(*hot_keys.columns)

    salted_df = add_salt(df, pmod(F.hash(*df.columns, partition_salt()), num_salts))
    replicated_summary = add_salt(summary, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_summary.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _hot_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return keys with more rows than the average shuffle partition, and their salt counts.

    By construction, there are fewer such keys than shuffle partitions.
    """
    counts = checkpoint_summary(df.groupBy(key.alias("_hot_key")).count())
    rows_per_partition = (
        counts.agg(F.sum("count")).first()[0] or 1
    ) / shuffle_partitions(df.sparkSession)
    num_salts = ceil(col("count") / rows_per_partition).alias("_salts")
    return counts.filter(col("count") > rows_per_partition).select(
        "_hot_key", num_salts
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries into one wide row per key.

    Each summary must have one row per key, or a single row if ``keys`` is empty.
    """
    unioned = stack(*summaries)
    metric_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )
