"""Scoring forecasts against observed generation. Error is forecast minus observed, in MW."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    hour,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from sunledger.functions.columns import ColumnOrName
from sunledger.functions.numbers import for_ranking, percent_of
from sunledger.functions.times import (
    TimestampLike,
    add_minutes,
    to_utc_date,
    horizon_hours,
    horizon_mins,
    instant,
)
from sunledger.operators.series import with_position
from sunledger.schemas import CREATED, END, PERIOD_MINS
from sunledger.workspace import checkpoint_summary

FORECAST = "generation_mw_forecast"
OBSERVED = "generation_mw_actual"

# Horizon bands in hours, as (exclusive lower, inclusive upper) bounds; None means no lower bound.
HORIZON_BANDS = {"0-8": (None, 8), "0-36": (None, 36), "8-36": (8, 36)}
# Horizons, in hours, used by the quick lagged MAE check.
LAGGED_HOURS = (0, 1, 2, 4, 8, 12, 24, 36)
# Sentinel for subtotal rows (all months or all hours) in the month and hour breakdown.
ALL = -1

_DAY_MINS = 24 * 60


def join_actuals(delivery: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join a delivery to actuals on period end, and on region if the actuals are regional.

    Rows with no matching actual are dropped.
    """
    join_keys = ["gsp_id", END] if "gsp_id" in actuals.columns else [END]
    observed = actuals.select(
        *join_keys,
        col("generation_mw").alias(OBSERVED),
        col("capacity_mwp").alias("capacity_mwp_actual"),
    )
    return delivery.withColumnRenamed("generation_mw", FORECAST).join(
        observed, join_keys
    )


def forecast_errors(joined: DataFrame) -> DataFrame:
    """Add horizon, error and absolute error columns to the output of ``join_actuals``."""
    error = col(FORECAST) - col(OBSERVED)
    return joined.withColumns(
        {
            "horizon_mins": horizon_mins(CREATED, END),
            "horizon_hours": horizon_hours(CREATED, END),
            "error_mw": error,
            "absolute_error_mw": F.abs(error),
        }
    )


def filter_min_target(delivery: DataFrame, min_end: TimestampLike | None) -> DataFrame:
    """Keep the periods that end at or after ``min_end``, if it is set."""
    return (
        delivery if min_end is None else delivery.filter(col(END) >= instant(min_end))
    )


def known_errors(errors: DataFrame) -> DataFrame:
    """Return the rows that have both a forecast and an observed value."""
    return errors.filter(col("error_mw").isNotNull())


def aggregate_errors(
    errors: DataFrame, group_by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Compute the count ``n``, mean absolute error ``mae`` and mean bias ``mbe`` per group."""
    return errors.groupBy(*group_by).agg(
        F.count("error_mw").alias("n"),
        avg(F.abs("error_mw")).alias("mae"),
        avg("error_mw").alias("mbe"),
        *extra_aggs,
    )


def pooled_scores() -> list[Column]:
    """Return aggregate expressions that roll up ``aggregate_errors`` groups, weighted by ``n``."""
    weighted_means = [
        try_divide(F.sum(col(name) * col("n")), F.sum("n")).alias(name)
        for name in ("mae", "mbe")
    ]
    return [F.sum("n").alias("n"), *weighted_means]


def normalised_mae() -> Column:
    """Return an aggregate for MAE as a percentage of capacity, over rows with positive capacity."""
    capacity = col("capacity_mwp_actual")
    return avg(when(capacity > 0, percent_of("absolute_error_mw", capacity))).alias(
        "nmae_pct"
    )


def error_by_horizon(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for each horizon in the data."""
    return aggregate_errors(
        errors.filter(col(CREATED).isNotNull()), [*keys, "horizon_mins"]
    )


def error_by_day(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for each ``target_date`` that has a non-null error."""
    return aggregate_errors(
        known_errors(errors), [*keys, to_utc_date(END).alias("target_date")]
    )


def error_by_band(
    by_horizon: DataFrame,
    keys: Sequence[str] = (),
    bands: Mapping[str, tuple[float | None, float]] = HORIZON_BANDS,
    scores: Sequence[str] = ("mae", "mbe"),
) -> DataFrame:
    """Average the ``error_by_horizon`` metrics per band, weighting every horizon equally."""
    hours = col("horizon_mins") / 60
    band_labels = [
        when((hours <= upper) & (lit(True) if lower is None else hours > lower), name)
        for name, (lower, upper) in bands.items()
    ]
    return (
        by_horizon.filter(col("n") > 0)
        .withColumn("band", explode(array_compact(array(*band_labels))))
        .groupBy(*keys, "band")
        .agg(
            F.count("*").alias("horizons"), *[avg(name).alias(name) for name in scores]
        )
    )


def error_by_month_and_hour(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics by month of year and hour of day, with subtotals under ``ALL``.

    Subtotals are rolled up from the finest grain to avoid duplicating input rows per grouping set.
    """
    calendar_columns = [month(END).alias("month_no"), hour(END).alias("hour_of_day")]
    levels = [["month_no", "hour_of_day"], ["month_no"], ["hour_of_day"], []]
    return (
        aggregate_errors(known_errors(errors), [*keys, *calendar_columns])
        .groupingSets([[*keys, *level] for level in levels], *keys, *levels[0])
        .agg(*pooled_scores())
        .fillna(ALL, levels[0])
    )


def worst_days(daily: DataFrame, keys: Sequence[str] = (), days: int = 5) -> DataFrame:
    """Return the top ``error_by_day`` rows by ``mae`` per series; ties go to the earlier date."""
    rank_window = Window.partitionBy(*keys).orderBy(
        for_ranking("mae").desc(), "target_date"
    )
    return (
        daily.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= days)
        .select(*keys, "rank_no", "target_date", "n", "mae", "mbe")
    )


def rolling_errors(
    daily: DataFrame, keys: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """Compute rolling metrics over the ``days`` days ending on each ``error_by_day`` date."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("target_date"))
        .rangeBetween(1 - days, 0)
    )
    count = F.sum("n").over(window)
    means = [
        (F.sum(col(name) * col("n")).over(window) / count).alias(f"{name}_{days}d")
        for name in ("mae", "mbe")
    ]
    return daily.select(
        *keys, "target_date", "n", "mae", count.alias(f"n_{days}d"), *means
    )


def pinball_loss(residual: Column, level: float) -> Column:
    """Return the pinball loss at quantile ``level``; ``residual`` is observed minus predicted."""
    return greatest(residual * level, residual * (level - 1))


def quantile_scores(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute p10 to p90 interval coverage, width and pinball loss by horizon, in daylight only."""
    observed = col(OBSERVED)
    p10 = col("generation_mw_p10")
    p90 = col("generation_mw_p90")
    is_scorable = (
        col(CREATED).isNotNull() & p10.isNotNull() & p90.isNotNull() & (observed > 0)
    )
    return (
        errors.filter(is_scorable)
        .groupBy(*keys, "horizon_mins")
        .agg(
            F.count("*").alias("n"),
            avg((observed < p10).cast("int")).alias("below_p10"),
            avg((observed > p90).cast("int")).alias("above_p90"),
            avg(p90 - p10).alias("mean_width_mw"),
            avg(pinball_loss(observed - p10, 0.1)).alias("pinball_p10"),
            avg(pinball_loss(observed - p90, 0.9)).alias("pinball_p90"),
        )
    )


def persistence_skill(
    errors: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare MAE by horizon against a persistence baseline.

    The baseline is the actual for the same period of the latest day available at creation time.
    """
    lag_days = greatest(ceil(col("horizon_mins") / _DAY_MINS), lit(1))
    baseline = actuals.filter(col("generation_mw").isNotNull()).select(
        col(END).alias("baseline_end"), col("generation_mw").alias("baseline_mw")
    )
    return (
        known_errors(errors)
        .filter(col(CREATED).isNotNull())
        .withColumn("baseline_end", add_minutes(END, -lag_days * _DAY_MINS))
        .join(baseline, "baseline_end")
        .groupBy(*keys, "horizon_mins")
        .agg(
            F.count("*").alias("n"),
            avg("absolute_error_mw").alias("mae"),
            avg(F.abs(col("baseline_mw") - col(OBSERVED))).alias("baseline_mae"),
        )
        .withColumn("mae_ratio", try_divide("mae", "baseline_mae"))
    )


def error_quantiles(
    errors: DataFrame, keys: Sequence[str] = (), accuracy: int = 1000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the absolute error in daylight.

    The rank error is at most 1 / ``accuracy``.
    """
    percentiles = (50, 90, 99)
    sketch = percentile_approx(
        "absolute_error_mw", [pct / 100 for pct in percentiles], accuracy
    )
    estimates = [
        col("sketch")[i].alias(f"p{pct}_mw") for i, pct in enumerate(percentiles)
    ]
    return (
        known_errors(errors)
        .filter(col(OBSERVED) > 0)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .select(*keys, "n", *estimates)
    )


def lagged_mae(
    forecasts_mw: DataFrame,
    keys: Sequence[str] = (),
    hours: Sequence[int] = LAGGED_HOURS,
) -> DataFrame:
    """Compute the MAE between each run's ``actual_mw`` and the h-hour forecast lagged by 2h runs.

    Lagging by row position instead of joining on time is only correct for a contiguous half-hourly
    series, so a large difference from the true error by horizon indicates gaps.
    """
    horizon_preds = [
        F.max(when(col("horizon_mins") == h * 60, col("pred"))) for h in hours
    ]
    runs = forecasts_mw.groupBy(*keys, "init_time").agg(
        F.max("actual_mw").alias("actual_mw"),
        map_from_arrays(lit(list(hours)), array(*horizon_preds)).alias("forecasts"),
    )
    exploded = with_position(checkpoint_summary(runs), keys, "init_time").select(
        *keys,
        "position",
        "actual_mw",
        explode("forecasts").alias("horizon_hours", "pred"),
    )
    target_position = col("position") + col("horizon_hours") * (60 // PERIOD_MINS)
    shifted = exploded.select(
        *keys, "horizon_hours", target_position.alias("position"), "pred"
    )
    joined = exploded.drop("pred").join(
        shifted, [*keys, "horizon_hours", "position"], "left"
    )
    errors = joined.withColumn("error_mw", col("pred") - col("actual_mw"))
    return aggregate_errors(errors, [*keys, "horizon_hours"]).drop("mbe")


def errors_by_case(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect one error per model into ``entries``, for each creation time and period.

    Entries are sorted by model name. A model's duplicate rows for a period are averaged.
    """
    return (
        known_errors(errors)
        .filter(col(CREATED).isNotNull())
        .groupBy(*keys, CREATED, END, "model")
        .agg(avg("error_mw").alias("error_mw"))
        .groupBy(*keys, CREATED, END)
        .agg(sort_array(collect_list(struct("model", "error_mw"))).alias("entries"))
    )


def model_pairs(cases: DataFrame, with_self: bool = False) -> DataFrame:
    """Explode each ``errors_by_case`` row into one row per pair of model entries, ``a`` and ``b``.

    Pairs are generated within a row, since a backtest has only a few models. Aggregate them in the
    same stage so that they are never shuffled.
    """
    tail = F.slice(
        "entries", col("place") + (1 if with_self else 2), array_size("entries")
    )
    exploded = cases.select("*", posexplode("entries").alias("place", "a"))
    return exploded.withColumn("b", explode(tail)).drop("place")


def compare_model_pairs(
    cases: DataFrame, keys: Sequence[str] = (), margin_mw: float = 1e-6
) -> DataFrame:
    """Compare each pair of models on the cases they have in common.

    A model wins a case when its absolute error is lower by more than ``margin_mw``.
    """
    abs_error_a = F.abs("a.error_mw")
    abs_error_b = F.abs("b.error_mw")
    return (
        model_pairs(cases)
        .groupBy(
            *keys, col("a.model").alias("model_a"), col("b.model").alias("model_b")
        )
        .agg(
            F.count("*").alias("n"),
            avg(abs_error_a).alias("mae_a"),
            avg(abs_error_b).alias("mae_b"),
            count_if(abs_error_b - abs_error_a > margin_mw).alias("wins_a"),
            count_if(abs_error_a - abs_error_b > margin_mw).alias("wins_b"),
        )
        .withColumn("draws", col("n") - col("wins_a") - col("wins_b"))
    )
