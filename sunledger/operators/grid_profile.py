"""Profiling statistics across all regions.

Only ``region_totals``, ``monthly_totals`` and ``total_by_time`` scan the grid, which may be valid
readings or a filled grid. Everything else is derived from those aggregates. Region 0, the national
estimate, is treated like any other region unless filtered out first or excluded by an option.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    hour,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from sunledger.functions.numbers import for_ranking, percent_of
from sunledger.functions.times import month_name, year_month
from sunledger.operators.joins import join_summary, join_summaries, stack
from sunledger.operators.series_profile import year_on_year
from sunledger.schemas import NATIONAL_GSP_ID

# Values of N for which the top N regions' share of generation is reported.
TOP_GROUPS = (10, 50, 100)

_MEASURES = {
    "generation": "generation_mw",
    "capacity": "capacity_mwp",
    "installed": "installedcapacity_mwp",
}


def _measure_aggregates() -> list[Column]:
    return [
        agg_func(column).alias(f"{measure}_{stat}")
        for measure, column in _MEASURES.items()
        for stat, agg_func in [("count", F.count), ("sum", F.sum), ("max", F.max)]
    ]


def region_totals(grid: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of each measure per region."""
    return grid.groupBy("gsp_id").agg(*_measure_aggregates())


def monthly_totals(grid: DataFrame) -> DataFrame:
    """Compute ``region_totals`` per ``year_month``, with the row count as ``cells``."""
    month = year_month("datetime_gmt").alias("year_month")
    return grid.groupBy("gsp_id", month).agg(
        F.count("*").alias("cells"), *_measure_aggregates()
    )


def merge_monthly_totals(months: DataFrame) -> DataFrame:
    """Roll up ``monthly_totals`` to one row per region."""
    metric_cols = months.drop("gsp_id", "year_month").columns
    aggs = [
        (F.max if name.endswith("_max") else F.sum)(name).alias(name)
        for name in metric_cols
    ]
    return months.groupBy("gsp_id").agg(*aggs)


def region_monthly_stats(months: DataFrame) -> DataFrame:
    """Compute each region's means, maxima, missing counts and share from ``monthly_totals``.

    Each region has one row per month, plus a rollup row with ``year_month`` set to ``all``.
    """
    metrics = [
        metric
        for measure in _MEASURES
        for metric in (
            try_divide(f"{measure}_sum", f"{measure}_count").alias(f"{measure}_mean"),
            col(f"{measure}_max"),
            (col("cells") - col(f"{measure}_count")).alias(f"{measure}_missing"),
        )
    ]
    stats = stack(
        months, merge_monthly_totals(months).withColumn("year_month", lit("all"))
    )
    stats = stats.select("gsp_id", "year_month", "cells", *metrics)
    totals = stats.groupBy("year_month").agg(F.sum("generation_mean").alias("total"))
    return join_summary(stats, totals, ["year_month"]).select(
        *stats.columns,
        _capacity_factor("generation_mean", "capacity_mean").alias("capacity_factor"),
        percent_of("generation_mean", "total").alias("share_pct"),
        _is_active().alias("is_active"),
    )


def _capacity_factor(generation_col: str, capacity_col: str) -> Column:
    return when(col(capacity_col) == 0, 0.0).otherwise(
        percent_of(generation_col, capacity_col)
    )


def _is_active() -> Column:
    return coalesce(col("generation_max") > 0, lit(False))


def total_by_time(grid: DataFrame) -> DataFrame:
    """Sum generation across regions per timestamp, with and without the national estimate."""
    regional_mw = when(col("gsp_id") != NATIONAL_GSP_ID, col("generation_mw"))
    return grid.groupBy("datetime_gmt").agg(
        coalesce(F.sum("generation_mw"), lit(0.0)).alias("total_mw"),
        coalesce(F.sum(regional_mw), lit(0.0)).alias("regional_mw"),
        F.count("generation_mw").alias("reporting_regions"),
    )


def region_summary(regions: DataFrame) -> DataFrame:
    """Derive the means, ``capacity_factor`` and ``is_active`` from ``region_totals``."""
    means = [
        try_divide(f"{measure}_sum", f"{measure}_count").alias(f"mean_{column}")
        for measure, column in _MEASURES.items()
    ]
    capacity_factor = _capacity_factor("mean_generation_mw", "mean_capacity_mwp")
    return (
        regions.select("gsp_id", *means, "generation_max")
        .withColumns({"capacity_factor": capacity_factor, "is_active": _is_active()})
        .drop("generation_max")
    )


def top_regions(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` regions of ``region_summary`` by mean generation, ranked from 1."""
    mean = for_ranking("mean_generation_mw")
    sort_key = struct(mean.isNull(), -mean, "gsp_id").alias("order")
    output_cols = ["gsp_id", "mean_generation_mw", "capacity_factor"]
    return (
        summary.select(sort_key, *output_cols)
        .orderBy("order")
        .limit(top_n)
        .agg(sort_array(collect_list(struct("*"))).alias("leaders"))
        .select(posexplode("leaders"))
        .select(
            (col("pos") + 1).alias("rank_no"), *[f"col.{name}" for name in output_cols]
        )
    )


def top_n_contribution(
    summary: DataFrame, include_national: bool = True, sizes: Sequence[int] = TOP_GROUPS
) -> DataFrame:
    """Compute the top N regions' share of total mean generation for each N in ``sizes``."""
    mean = col("mean_generation_mw")
    eligible = summary.filter(mean.isNotNull())
    if not include_national:
        eligible = eligible.filter(col("gsp_id") != NATIONAL_GSP_ID)

    def compute_share(top_n: int) -> Column:
        mean_if_top_n = when(col("rank_no") <= top_n, mean)
        return struct(
            lit(include_national).alias("include_national"),
            lit(top_n).alias("top_n"),
            F.count(mean_if_top_n).alias("regions"),
            percent_of(F.sum(mean_if_top_n), F.max("whole")).alias("share_pct"),
        )

    return (
        stack(
            top_regions(eligible, max(sizes)), eligible.agg(F.sum(mean).alias("whole"))
        )
        .agg(array(*[compute_share(top_n) for top_n in sizes]).alias("shares"))
        .select(inline("shares"))
    )


def grid_coverage(regions: DataFrame, time_totals: DataFrame) -> DataFrame:
    """Return the grid's time range, region coverage and the number of ``cells`` if it is dense."""
    extent = join_summaries(
        time_totals.agg(
            F.min("datetime_gmt").alias("first_time"),
            F.max("datetime_gmt").alias("last_time"),
            F.count("*").alias("times"),
        ),
        regions.agg(F.count("*").alias("regions"), F.max("gsp_id").alias("max_gsp_id")),
    )
    return extent.withColumn("cells", col("times") * col("regions")).drop("times")


def grid_stats(regions: DataFrame) -> DataFrame:
    """Compute the grid-wide count, mean and maximum of each measure, plus ``active_regions``."""
    aggs = []
    for measure in _MEASURES:
        count = F.sum(f"{measure}_count")
        aggs += [
            count.alias(f"{measure}_count"),
            try_divide(F.sum(f"{measure}_sum"), count).alias(f"{measure}_mean"),
            F.max(f"{measure}_max").alias(f"{measure}_max"),
        ]
    return regions.agg(
        *aggs, count_if(col("generation_max") > 0).alias("active_regions")
    )


def grid_missing(coverage_and_stats: DataFrame) -> DataFrame:
    """Add the count and percentage of missing cells for each measure, including absent rows."""
    metrics = {}
    for measure in _MEASURES:
        missing = col("cells") - col(f"{measure}_count")
        metrics[f"{measure}_missing"] = missing
        metrics[f"{measure}_missing_pct"] = percent_of(missing, "cells")
    return coverage_and_stats.withColumns(metrics)


def _mean_totals(time_totals: DataFrame, bucket: Column | str) -> DataFrame:
    return time_totals.groupBy(bucket).agg(
        F.count("total_mw").alias("timesteps"),
        coalesce(avg("total_mw"), lit(0.0)).alias("mean_total_mw"),
    )


def _cycle_profile(
    time_totals: DataFrame, bucket: Column, min_bucket: int, max_bucket: int
) -> DataFrame:
    all_buckets = time_totals.sparkSession.range(
        min_bucket, max_bucket + 1, numPartitions=1
    )
    return _mean_totals(
        stack(
            time_totals.select(bucket.alias("bucket_no"), "total_mw"),
            all_buckets.select(col("id").cast("int").alias("bucket_no")),
        ),
        "bucket_no",
    )


def grid_hourly_profile(time_totals: DataFrame) -> DataFrame:
    """Average ``total_by_time`` by hour of day, using 0 for hours with no data."""
    return _cycle_profile(time_totals, hour("datetime_gmt"), 0, 23)


def grid_monthly_profile(time_totals: DataFrame) -> DataFrame:
    """Average ``total_by_time`` by month of year, using 0 for months with no data."""
    return _cycle_profile(time_totals, F.month("datetime_gmt"), 1, 12)


def grid_yearly_profile(time_totals: DataFrame) -> DataFrame:
    """Average ``total_by_time`` for each year present and add the year-on-year change."""
    yearly_means = _mean_totals(time_totals, year("datetime_gmt").alias("year_no"))
    return year_on_year(yearly_means, {"mean_total_mw": ("change_mw", "change_pct")})


def grid_extremes(time_totals: DataFrame) -> DataFrame:
    """Return the peak hour and the names of the best and worst months; ties go to the earliest."""
    mean = for_ranking("mean_total_mw")
    highest = min_by("bucket_no", struct(-mean, "bucket_no"))
    lowest = min_by("bucket_no", struct(mean, "bucket_no"))
    return join_summaries(
        grid_hourly_profile(time_totals).agg(highest.alias("peak_hour")),
        grid_monthly_profile(time_totals).agg(
            month_name(highest).alias("best_month"),
            month_name(lowest).alias("worst_month"),
        ),
    )


def grid_overview(regions: DataFrame, time_totals: DataFrame) -> DataFrame:
    """Summarise the grid's coverage, statistics, missing cells and extremes in a single row."""
    coverage = grid_coverage(regions, time_totals)
    extremes = grid_extremes(time_totals)
    metric_cols = [
        f"{measure}_{stat}"
        for measure in _MEASURES
        for stat in ("mean", "max", "missing", "missing_pct")
    ]
    return grid_missing(join_summaries(coverage, grid_stats(regions), extremes)).select(
        *coverage.columns, *metric_cols, "active_regions", *extremes.columns
    )
