"""Compare delivery versions to find shared runs and subset relationships.

A version is a multiset of delivery rows with the same ``publication`` id. A run is the rows of a
version with the same creation time, which may be null. Runs are first compared by order-independent
checksums, and only mismatched runs are shuffled for a row-level diff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sunledger.operators.joins import join_summary, join_summaries, stack
from sunledger.schemas import CREATED, DELIVERY_COLUMNS, END
from sunledger.shares import repartition_by_row_count
from sunledger.workspace import checkpoint_summary

PAIR = ("a", "b")
SIDE_SIGNS = {"a": 1, "b": -1}

_CHECKSUM_COLUMNS = ("row_count", "high_sum", "low_sum")


def row_checksums(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and the sums of its row hashes' high and low 32 bits."""
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*DELIVERY_COLUMNS, *map(isnull, DELIVERY_COLUMNS))
    hash_halves = shiftright("_hash", 32), shiftright(shiftleft("_hash", 32), 32)
    aggs = [count("*"), *map(F.sum, hash_halves)]
    hashed = deliveries.withColumn("_hash", row_hash)
    return hashed.groupBy(*keys).agg(
        *[agg.alias(name) for agg, name in zip(aggs, _CHECKSUM_COLUMNS)]
    )


def merged_checksums() -> list[Column]:
    """Return aggregate expressions that roll up the output of ``row_checksums``."""
    return [F.sum(name).alias(name) for name in _CHECKSUM_COLUMNS]


def checksum() -> Column:
    """Return a 16-character hex digest for a row of ``row_checksums``."""
    return format_string("%016x", xxhash64(*_CHECKSUM_COLUMNS))


def cumulative_batches(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a snapshot per series and ``batch_no`` containing that batch and all earlier ones."""
    batches = deliveries.select(*keys, col("batch_no").alias("_as_of")).distinct()
    cumulative = join_summary(deliveries, batches, keys).filter(
        col("batch_no") <= col("_as_of")
    )
    return cumulative.withColumn("batch_no", col("_as_of")).drop("_as_of")


def version_pairs(
    versions: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all publication pairs in each group, with ``a`` before ``b`` by ``order_cols``."""

    def select_side(side: str) -> DataFrame:
        return versions.select(
            struct(*group_cols).alias("family"),
            col("publication").alias(side),
            struct(*order_cols).alias(f"place_{side}"),
        )

    return (
        select_side("a")
        .join(select_side("b"), "family")
        .filter("place_a < place_b")
        .select(*PAIR)
    )


def explode_pair_sides(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per side, with that side's ``publication`` and ``sign``."""
    sides = [
        struct(col(side).alias("publication"), lit(sign).alias("sign"))
        for side, sign in SIDE_SIGNS.items()
    ]
    return pairs.select("*", inline(array(*sides)))


def compare_runs(
    pairs: DataFrame, deliveries: DataFrame, run_checksums: DataFrame
) -> DataFrame:
    """Diff each pair by run, counting the rows on each side and those lost and added from a to b.

    ``run_checksums`` is the ``row_checksums`` of ``deliveries`` by publication and creation time.
    Each run's ``change`` is ``lost``, ``added``, ``changed`` or ``equal``. Rows are compared as
    multisets, so every extra duplicate on one side counts as a difference.
    """
    run_cols = [*PAIR, CREATED]
    is_lost = col("rows_b") == 0
    is_added = col("rows_a") == 0
    side_counts = [
        F.sum(when(col("sign") == sign, col("row_count")).otherwise(0)).alias(
            f"rows_{side}"
        )
        for side, sign in SIDE_SIGNS.items()
    ]
    checksums_differ = (
        F.min(xxhash64(*_CHECKSUM_COLUMNS)) != F.max(xxhash64(*_CHECKSUM_COLUMNS))
    ).alias("differs")
    comparison = checkpoint_summary(
        join_summary(run_checksums, explode_pair_sides(pairs), ["publication"])
        .groupBy(*run_cols)
        .agg(*side_counts, checksums_differ)
    )

    # Wrap the creation time in a struct to make the join null-safe.
    run_key = struct(CREATED).alias("run")
    mismatched_runs = comparison.filter("differs")
    mismatched_sides = explode_pair_sides(mismatched_runs.select(*PAIR, run_key))
    signed_rows = join_summary(
        deliveries.select("*", run_key), mismatched_sides, ["publication", "run"]
    )
    row_count = (
        mismatched_runs.agg(F.sum(col("rows_a") + col("rows_b"))).first()[0] or 0
    )
    diff_counts = (
        repartition_by_row_count(signed_rows, *run_cols, END, row_count=row_count)
        .groupBy(*PAIR, *DELIVERY_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .groupBy(*run_cols)
        .agg(
            F.sum(greatest("surplus", lit(0))).alias("rows_lost"),
            F.sum(greatest(-col("surplus"), lit(0))).alias("rows_added"),
        )
    )
    unmatched_counts = {
        "rows_lost": when(is_lost, col("rows_a")).otherwise(0),
        "rows_added": when(is_added, col("rows_b")).otherwise(0),
    }
    change_type = (
        when(is_lost, "lost").when(is_added, "added").when(col("differs"), "changed")
    )
    run_diffs = join_summaries(
        comparison.withColumns(unmatched_counts), diff_counts, keys=run_cols
    )
    return run_diffs.withColumn("change", change_type.otherwise("equal")).drop(
        "differs"
    )


def is_shared_init() -> Column:
    """Return a predicate for ``compare_runs`` rows on both sides with a non-null creation time."""
    return col("change").isin("equal", "changed") & col(CREATED).isNotNull()


def summarise_pairs(pairs: DataFrame, run_diffs: DataFrame) -> DataFrame:
    """Count each pair's runs by change type and flag if either side is a subset of the other."""
    suffixes = {
        "lost": "only_a",
        "added": "only_b",
        "equal": "equal",
        "changed": "changed",
    }
    run_counts = [
        count_if(col("change") == change).alias(f"runs_{suffixes[change]}")
        for change in suffixes
    ]
    by_pair = stack(pairs, run_diffs).groupBy(*PAIR)
    return by_pair.agg(
        *run_counts,
        (count_if(col("rows_lost") > 0) == 0).alias("a_within_b"),
        (count_if(col("rows_added") > 0) == 0).alias("b_within_a"),
    )


def superseded(summary: DataFrame) -> DataFrame:
    """Map each superseded ``publication`` to every maximal superset of it, as ``holder``.

    ``summary`` comes from ``summarise_pairs``. Among identical publications, the last supersedes
    the others. Supersets that are themselves superseded are omitted; containment is transitive,
    so the end of each chain is still listed.
    """
    subset = when(col("a_within_b"), col("a")).when(col("b_within_a"), col("b"))
    superset = when(col("a_within_b"), col("b")).otherwise(col("a"))
    edges = checkpoint_summary(
        summary.select(subset.alias("publication"), superset.alias("holder")).dropna()
    )
    return edges.join(edges.select("publication").toDF("holder"), "holder", "left_anti")
