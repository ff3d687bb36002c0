"""Build half-hourly forecasts from an hourly model's cross-validation shards.

The model is trained once per horizon and held-out year, and each training job writes one shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    format_string,
    inline,
    least,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
    year,
)

from sunledger.operators.forecasts import deduplicate_forecasts, quantile_columns
from sunledger.operators.joins import join_summary, join_summaries
from sunledger.schemas import PERIOD_MINS

# Held-out years, horizons in hours and file name templates for a full cross-validation.
FOLD_YEARS = range(2016, 2023)
HORIZON_HOURS = range(41)
SHARD_NAMES = (
    "Backtest_horizon_%d_year_%d.csv",
    "Backtest_test_horizon_%d_year_%d.csv",
)


def _explode_expected_shards(
    df: DataFrame, years: Sequence[int], horizons: Sequence[int]
) -> DataFrame:
    folds = df.withColumn("fold_year", explode(lit(sorted(set(years)))))
    return folds.withColumn("horizon_hours", explode(lit(sorted(set(horizons)))))


def identify_shards(
    df: DataFrame,
    years: Sequence[int] = FOLD_YEARS,
    horizons: Sequence[int] = HORIZON_HOURS,
) -> DataFrame:
    """Add ``horizon_hours``, ``fold_year`` and ``name_no`` by file name, dropping unmatched files.

    There are only two valid names per year and horizon, so a lookup is used instead of parsing.
    """
    file_names = [
        format_string(template, "horizon_hours", "fold_year")
        for template in SHARD_NAMES
    ]
    shards = _explode_expected_shards(
        df.sparkSession.range(0, 1, numPartitions=1), years, horizons
    )
    lookup = shards.select(
        "*", posexplode(array(*file_names)).alias("name_no", "file_name")
    )
    return df.join(broadcast(lookup.drop("id")), "file_name")


def _is_held_out() -> Column:
    return year("init_time") == col("fold_year")


def _is_complete(forecasts: DataFrame) -> Column:
    return least(
        lit(True), *[col(name).isNotNull() for name in quantile_columns(forecasts)]
    )


def filter_cv_year(shards: DataFrame) -> DataFrame:
    """Filter each shard to its held-out year, since the other years were used for training."""
    return shards.filter(_is_held_out())


def assemble_horizons(shards: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Assemble complete held-out runs from the output of ``identify_shards``.

    A run needs horizon 0 and every horizon for which its series has a shard in any year, so a
    missing shard drops all runs for that year. Duplicates are resolved by keeping the first row,
    ordered by file name and then line number.
    """
    shards = shards.withColumn("horizon_mins", col("horizon_hours") * 60)
    # Pack name_no and line_no into a long for hash aggregation; a struct forces sort aggregation.
    sort_key = shiftleft(col("name_no").cast("long"), 62) + col("line_no")
    return drop_incomplete_runs(
        deduplicate_forecasts(filter_cv_year(shards), keys, sort_key), keys, shards
    )


def drop_incomplete_runs(
    forecasts: DataFrame,
    keys: Sequence[str] = (),
    horizons_from: DataFrame | None = None,
) -> DataFrame:
    """Keep runs that have every quantile at horizon 0 and at all other horizons of their series.

    The required horizons per series come from ``horizons_from``, which defaults to ``forecasts``.
    """
    nonzero_horizon = when(col("horizon_mins") != 0, col("horizon_mins"))
    expected_counts = (
        (forecasts if horizons_from is None else horizons_from)
        .groupBy(*keys)
        .agg((count_distinct(nonzero_horizon) + 1).alias("_needed"))
    )
    return (
        join_summary(forecasts.filter(_is_complete(forecasts)), expected_counts, keys)
        .withColumn("_found", count("*").over(Window.partitionBy(*keys, "init_time")))
        .filter(col("_found") == col("_needed"))
        .select(*forecasts.columns)
    )


def interpolate_half_hour(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolate midpoints between horizons an hour apart, flagged ``interpolated``.

    A null neighbour yields null. Missing hours are not filled and existing half hours are kept.
    """
    quantiles = quantile_columns(forecasts)
    run_window = Window.partitionBy(*keys, "init_time").orderBy(
        col("horizon_mins").cast("long")
    )
    with_neighbours = forecasts.withColumns(
        {
            "_next_hour": first(struct(*quantiles)).over(
                run_window.rangeBetween(60, 60)
            ),
            "_half_hours": count("*").over(
                run_window.rangeBetween(PERIOD_MINS, PERIOD_MINS)
            ),
        }
    )
    original = struct("horizon_mins", *quantiles, lit(False).alias("interpolated"))
    midpoint = struct(
        (col("horizon_mins") + PERIOD_MINS).alias("horizon_mins"),
        *[
            ((col(name) + col("_next_hour")[name]) / 2).alias(name)
            for name in quantiles
        ],
        lit(True).alias("interpolated"),
    )
    should_interpolate = col("_next_hour").isNotNull() & (col("_half_hours") == 0)
    rows = when(should_interpolate, array(original, midpoint)).otherwise(
        array(original)
    )
    return with_neighbours.select(*keys, "init_time", inline(rows))


def shard_coverage(
    df: DataFrame,
    keys: Sequence[str] = (),
    years: Sequence[int] = FOLD_YEARS,
    horizons: Sequence[int] = HORIZON_HOURS,
) -> DataFrame:
    """Count the files, rows and missing init times for every expected shard of every series."""
    shard_keys = [*keys, "fold_year", "horizon_hours"]
    shards = identify_shards(df, years, horizons)
    expected = _explode_expected_shards(df.select(*keys).distinct(), years, horizons)
    shard_stats = shards.groupBy(*shard_keys).agg(
        count_distinct("file_name").alias("files"),
        count("*").alias("row_count"),
        count_if(_is_held_out() & ~_is_complete(shards)).alias("incomplete_rows"),
    )
    init_counts = (
        filter_cv_year(shards)
        .groupBy(*keys, "fold_year", "init_time")
        .agg(collect_set("horizon_hours").alias("found"))
        .withColumn("at_zero", array_contains("found", 0))
        .withColumn("horizon_hours", explode("found"))
        .groupBy(*shard_keys)
        .agg(
            count("*").alias("held_out_inits"),
            count_if("at_zero").alias("shared_inits"),
        )
    )
    # Horizon 0 shares all init times with itself, so the maximum is its init count.
    horizon_zero_inits = F.max("shared_inits").over(
        Window.partitionBy(*keys, "fold_year")
    )
    return (
        join_summaries(expected, shard_stats, init_counts, keys=shard_keys)
        .fillna(0)
        .withColumn("absent_inits", horizon_zero_inits - col("shared_inits"))
        .select(
            *shard_keys,
            "files",
            "row_count",
            "held_out_inits",
            "incomplete_rows",
            "absent_inits",
        )
    )
