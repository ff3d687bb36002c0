"""Set operations on runs: appending batches, merging model variants, finding common init times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sunledger.functions.columns import ColumnOrName
from sunledger.operators.forecasts import drop_empty_rows, quantile_columns
from sunledger.operators.joins import join_summary, stack
from sunledger.schemas import CREATED
from sunledger.workspace import checkpoint_summary


def concat_runs(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames of runs, keeping duplicates and tagging each with a 1-based ``batch_no``."""
    return stack(
        *[df.withColumn("batch_no", lit(index)) for index, df in enumerate(dfs, 1)]
    )


def distinct_inits(
    df: DataFrame, keys: Sequence[str] = (), init: str = CREATED
) -> DataFrame:
    """Return the distinct non-null init times of each series, as ``init_time``."""
    non_null = df.filter(col(init).isNotNull())
    return non_null.select(*keys, col(init).alias("init_time")).distinct()


def find_overlapping_inits(
    df: DataFrame,
    keys: Sequence[str] = (),
    batch: ColumnOrName = "batch_no",
    init: str = CREATED,
) -> DataFrame:
    """Find init times that appear in more than one ``batch`` of a series."""
    return (
        df.filter(col(init).isNotNull())
        .groupBy(*keys, col(init).alias("init_time"))
        .agg(
            F.min(batch).alias("first_batch"),
            F.max(batch).alias("last_batch"),
            count("*").alias("row_count"),
        )
        .filter(col("first_batch") != col("last_batch"))
    )


def merge_models(
    deliveries: DataFrame, model: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge all models into ``model``, renumbering batches from 1 by earliest creation time."""
    batch_keys = [*keys, "model", "batch_no"]
    window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("first"), "model", "batch_no"
    )
    batch_starts = deliveries.groupBy(*batch_keys).agg(F.min(CREATED).alias("first"))
    batch_numbers = batch_starts.select(
        *batch_keys, row_number().over(window).alias("number")
    )
    updates = {"model": lit(model), "batch_no": col("number")}
    return (
        join_summary(deliveries, batch_numbers, batch_keys)
        .withColumns(updates)
        .drop("number")
    )


def count_batch_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per series, batch and creation time, including null creation times."""
    return batches.groupBy(*keys, "batch_no", CREATED).agg(
        count("*").alias("row_count")
    )


def split_disjoint(runs: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``count_batch_rows`` output by whether a series' batches share any init time.

    Return the rows of disjoint series, with the series' ``first_init`` added, and the overlaps of
    the remaining series, in the same schema as ``find_overlapping_inits``.
    """
    window = Window.partitionBy(*keys)
    init_window = window.orderBy(CREATED).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    rejected = bool_or("is_shared").over(window)
    min_init = F.min(CREATED).over(window)
    flagged = runs.withColumn("is_shared", count(CREATED).over(init_window) > 1)
    flagged = checkpoint_summary(
        flagged.withColumns({"refused": rejected, "first_init": min_init})
    )
    shared_inits = flagged.filter("is_shared").groupBy(
        *keys, col(CREATED).alias("init_time")
    )
    overlaps = shared_inits.agg(
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
        F.sum("row_count").alias("row_count"),
    )
    return flagged.filter(~col("refused")).drop("is_shared", "refused"), overlaps


def find_duplicate_batches(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find incoming batches that match an existing one on number, init times and rows per init.

    Both inputs have the ``count_batch_rows`` schema. ``existing`` may have extra columns that
    distinguish batches with the same number.
    """

    def hash_batches(runs: DataFrame) -> DataFrame:
        batch_keys = runs.drop(CREATED, "row_count").columns
        return runs.groupBy(*batch_keys).agg(
            bit_xor(xxhash64(CREATED, "row_count")).alias("shape")
        )

    join_keys = [*keys, "batch_no", "shape"]
    return (
        hash_batches(incoming)
        .join(hash_batches(existing), join_keys, "left_semi")
        .drop("shape")
    )


def find_delivery_overlaps(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find series whose incoming and existing runs have overlapping creation time ranges."""

    def get_range(runs: DataFrame, suffix: str) -> DataFrame:
        bounds = F.min(CREATED).alias(f"first_{suffix}"), F.max(CREATED).alias(
            f"last_{suffix}"
        )
        return runs.groupBy(*keys).agg(*bounds)

    ranges = get_range(incoming, "offered").join(
        get_range(existing, "delivered"), list(keys)
    )
    return ranges.filter(
        "first_offered < last_delivered AND first_delivered < last_offered"
    )


def concat_disjoint(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union two deliveries with ``concat_runs``; raise ``ValueError`` on a shared init time."""
    batches = concat_runs(earlier, later)
    overlap = find_overlapping_inits(batches, keys).select(*keys, "init_time").first()
    if overlap is not None:
        raise ValueError(f"the deliveries overlap, for example at {overlap.asDict()}")
    return batches


def _precedence(preferred: str | None) -> list[Column]:
    return [*([] if preferred is None else [col("model") != preferred]), col("run_id")]


def union_distinct(
    runs: DataFrame, keys: Sequence[str] = (), preferred: str | None = None
) -> DataFrame:
    """Deduplicate identical runs, prioritising the ``preferred`` model, then the lowest run id.

    An all-null row is equivalent to an absent row. Runs with the same init time that differ in any
    value are all kept in full. Runs are compared by value rather than by hash, using an array with
    one element per horizon.
    """
    quantiles = quantile_columns(runs)
    run_keys = ["run_id", *keys, "model", "init_time"]
    non_null_cells = F.filter(
        "cells", lambda cell: coalesce(*[cell[name] for name in quantiles]).isNotNull()
    )
    dedup_window = Window.partitionBy(*keys, "init_time", "values").orderBy(
        *_precedence(preferred)
    )
    return (
        runs.groupBy(*run_keys)
        .agg(sort_array(collect_set(struct("horizon_mins", *quantiles))).alias("cells"))
        .withColumn("values", non_null_cells)
        .withColumn("rank", rank().over(dedup_window))
        .filter(col("rank") == 1)
        .select(*run_keys, inline("cells"))
    )


def deduplicate_runs_by_init(
    runs: DataFrame, keys: Sequence[str] = (), preferred: str | None = None
) -> DataFrame:
    """Keep one non-empty run per init time, by ``preferred`` model and then lowest run id."""
    dedup_window = Window.partitionBy(*keys, "init_time").orderBy(
        *_precedence(preferred)
    )
    ranked = drop_empty_rows(runs).withColumn("rank", rank().over(dedup_window))
    return ranked.filter(col("rank") == 1).drop("rank")


def distinct_model_runs(deliveries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per model and creation time, keeping null times so every model appears."""
    return deliveries.select(*keys, "model", CREATED).distinct()


def count_models(deliveries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the distinct ``models`` in each backtest."""
    return deliveries.groupBy(*keys).agg(count_distinct("model").alias("models"))


def common_inits(runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the creation times in ``distinct_model_runs`` common to all models of a backtest."""
    per_init = runs.filter(col(CREATED).isNotNull()).groupBy(*keys, CREATED)
    model_counts = per_init.agg(count("*").alias("models"))
    return model_counts.join(count_models(runs, keys), [*keys, "models"]).select(
        *keys, CREATED
    )


def restrict_common_inits(
    deliveries: DataFrame, common: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the runs in ``common_inits``, so that all models are evaluated on the same weather."""
    return join_summary(deliveries, common, [*keys, CREATED], "left_semi")


def count_inits(
    runs: DataFrame, common: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``inits`` per model, along with ``models`` and ``common_inits`` per backtest."""
    backtest_window = Window.partitionBy(*keys)
    counts = stack(
        runs.groupBy(*keys, "model").agg(count(CREATED).alias("inits")),
        common.groupBy(*keys).count(),
    )
    return counts.select(
        *keys,
        "model",
        "inits",
        count("model").over(backtest_window).alias("models"),
        coalesce(F.max("count").over(backtest_window), lit(0)).alias("common_inits"),
    ).filter(col("model").isNotNull())
