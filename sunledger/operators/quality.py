"""Data quality checks for deliveries: gaps, nulls, unexpected horizons and out-of-range values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from sunledger.functions.times import (
    to_utc_date,
    horizon_hours,
    horizon_mins,
    minutes_between,
    week_index,
)
from sunledger.operators.series import with_next
from sunledger.schemas import (
    CREATED,
    DELIVERY_COLUMNS,
    DELIVERY_TIMES,
    END,
    PERIOD_MINS,
    START,
)

# Expected range of forecast horizons in a delivery, in hours (both bounds inclusive).
EXPECTED_HOURS = (0, 48)


def find_gaps(
    inits: DataFrame, keys: Sequence[str] = (), cadence_mins: int = PERIOD_MINS
) -> DataFrame:
    """Return the init times whose next init time is not exactly one cadence later.

    ``inits`` must be deduplicated. The last init time of each series is always included.
    """
    next_init = col("next.init_time")
    return (
        with_next(inits, keys, "init_time", ["init_time"])
        .select(
            *keys,
            "init_time",
            next_init.alias("next_init_time"),
            minutes_between("init_time", next_init).alias("gap_mins"),
        )
        .filter(~col("gap_mins").eqNullSafe(cadence_mins))
    )


def unbroken_stretches(
    stretches: DataFrame, keys: Sequence[str] = (), cadence_mins: int = PERIOD_MINS
) -> DataFrame:
    """Merge overlapping or adjacent run intervals (``init_time`` to ``last_init_time``).

    ``last_init_time`` may be null for a single run. Intervals are only merged within a week, so no
    task processes a whole series. Input order, grouping and duplicates do not affect the result.
    """
    interval_end = coalesce("last_init_time", "init_time").alias("last_init_time")
    week_window = Window.partitionBy(*keys, "week").orderBy(
        "init_time", "last_init_time"
    )
    prev_end = F.max("last_init_time").over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_id = count_if(minutes_between("reach", "init_time") > cadence_mins).over(
        week_window
    )
    return (
        stretches.select(*keys, "init_time", interval_end)
        .distinct()
        .withColumn("week", week_index("init_time"))
        .withColumn("reach", prev_end)
        .withColumn("stretch", interval_id)
        .groupBy(*keys, "week", "stretch")
        .agg(
            F.min("init_time").alias("init_time"),
            F.max("last_init_time").alias("last_init_time"),
        )
        .drop("week", "stretch")
    )


def gaps_between_intervals(stretches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the gap from each ``unbroken_stretches`` interval to the next (null for the last)."""
    next_init = col("next.init_time")
    return with_next(stretches, keys, "init_time", ["init_time"]).select(
        *keys,
        col("last_init_time").alias("init_time"),
        next_init.alias("next_init_time"),
        minutes_between("last_init_time", next_init).alias("gap_mins"),
    )


def gap_histogram(gaps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``gaps`` by duration."""
    non_null_gaps = gaps.filter(col("gap_mins").isNotNull())
    return non_null_gaps.groupBy(*keys, "gap_mins").agg(count("*").alias("gaps"))


def missing_runs(gaps: DataFrame, cadence_mins: int = PERIOD_MINS) -> DataFrame:
    """Return the gaps longer than the cadence, with the number of ``missing_runs`` in each."""
    long_gaps = gaps.filter(col("gap_mins") > cadence_mins)
    return long_gaps.withColumn(
        "missing_runs", ceil(col("gap_mins") / cadence_mins) - 1
    )


def aggregate_delivery(
    delivery: DataFrame, keys: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate row counts, non-null counts and capacity sums per series.

    ``by`` adds ``creation_date``, ``horizon_mins`` or both to the grouping. The reports below are
    built from these aggregates, so they can share a single scan of the delivery.
    """
    dimensions = {
        "creation_date": to_utc_date(CREATED),
        "horizon_mins": horizon_mins(CREATED, END),
    }
    return delivery.groupBy(*keys, *[dimensions[name].alias(name) for name in by]).agg(
        count("*").alias("row_count"),
        F.sum("capacity_mwp").alias("capacity_sum"),
        *[count(name).alias(f"known_{name}") for name in DELIVERY_COLUMNS],
    )


def _row_count() -> Column:
    return F.sum("row_count").alias("row_count")


def rows_per_year(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows (not runs) per creation year."""
    dated = aggregates.filter(col("creation_date").isNotNull())
    return dated.groupBy(*keys, year("creation_date").alias("creation_year")).agg(
        _row_count()
    )


def horizon_histogram(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per non-null horizon."""
    non_null_df = aggregates.filter(col("horizon_mins").isNotNull())
    hours = (col("horizon_mins") / 60).alias("horizon_hours")
    return non_null_df.groupBy(*keys, "horizon_mins").agg(hours, _row_count())


def daily_mean_capacity(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count and row-weighted mean capacity for each creation date that has rows."""
    dated = aggregates.filter(col("creation_date").isNotNull())
    mean = try_divide(F.sum("capacity_sum"), F.sum("known_capacity_mwp"))
    return dated.groupBy(*keys, "creation_date").agg(
        _row_count(), mean.alias("mean_capacity_mwp")
    )


def daily_counts_filled(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill in the missing dates within each ``daily_mean_capacity`` series with a count of 0."""
    row_date = col("creation_date")
    fill_end = coalesce(date_sub("next.creation_date", 1), row_date)
    has_rows = col("date") == row_date
    return (
        with_next(daily, keys, "creation_date", ["creation_date"])
        .withColumn("offset", explode(sequence(lit(0), datediff(fill_end, row_date))))
        .withColumn("date", date_add(row_date, "offset"))
        .select(
            *keys,
            col("date").alias("creation_date"),
            when(has_rows, col("row_count")).otherwise(0).alias("row_count"),
            when(has_rows, col("mean_capacity_mwp")).alias("mean_capacity_mwp"),
        )
    )


def null_counts(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the number of nulls (``missing_count``) per series and ``column_name``."""
    columns = list(DELIVERY_COLUMNS)
    counts = [
        F.sum(col("row_count") - col(f"known_{name}")).alias(name) for name in columns
    ]
    per_series = aggregates.groupBy(*keys).agg(*counts)
    return per_series.unpivot(list(keys), columns, "column_name", "missing_count")


def _any_null(columns: Sequence[str]) -> Column:
    return greatest(*[col(name).isNull() for name in columns])


def _is_unexpected_horizon(expected_hours: Sequence[float]) -> Column:
    return ~coalesce(horizon_hours(CREATED, END).between(*expected_hours), lit(False))


def unexpected_horizons(
    delivery: DataFrame, expected_hours: Sequence[float] = EXPECTED_HOURS
) -> DataFrame:
    """Return the rows whose ``horizon_hours`` is null or outside the expected range."""
    unexpected = delivery.filter(_is_unexpected_horizon(expected_hours))
    return unexpected.withColumn("horizon_hours", horizon_hours(CREATED, END))


def integrity_summary(
    delivery: DataFrame,
    keys: Sequence[str] = (),
    expected_hours: Sequence[float] = EXPECTED_HOURS,
) -> DataFrame:
    """Summarise counts, date coverage, nulls and unexpected horizons in one row per series."""
    # Grouping sets count each row by creation time and by period start. Both distinct counts then
    # come from one shuffle of partial aggregates, and dates are derived from the creation times.
    per_time = delivery.groupingSets(
        [[*keys, CREATED], [*keys, START]], *keys, CREATED, START
    ).agg(
        (grouping(START) == 1).alias("is_run"),
        count("*").alias("rows"),
        bool_or(_any_null(DELIVERY_COLUMNS)).alias("missing"),
        count_if(_is_unexpected_horizon(expected_hours)).alias("unexpected"),
    )
    date = to_utc_date(CREATED)
    days_spanned = datediff(F.max(date), F.min(date)) + 1
    return per_time.groupBy(*keys).agg(
        F.sum(when(col("is_run"), col("rows"))).alias("row_count"),
        count(CREATED).alias("distinct_inits"),
        count(START).alias("distinct_starts"),
        bool_or("missing").alias("any_missing"),
        F.sum(when(col("is_run"), col("unexpected"))).alias("unexpected_horizon_rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        (days_spanned - count_distinct(date)).alias("empty_days"),
    )


def with_verdict(
    delivery: DataFrame, expected_hours: Sequence[float] = EXPECTED_HOURS
) -> DataFrame:
    """Add a ``verdict`` column with the first validation check each row fails, or ``ok``.

    Older models have no capacity or percentiles, so nulls in those columns are allowed.
    """
    value, p10, p90 = map(
        col, ["generation_mw", "generation_mw_p10", "generation_mw_p90"]
    )
    verdict = (
        when(_any_null(DELIVERY_TIMES), "missing_time")
        .when(minutes_between(START, END) != PERIOD_MINS, "bad_period")
        .when(_is_unexpected_horizon(expected_hours), "bad_horizon")
        .when(value.isNull(), "missing_value")
        .when((value < 0) | (value > col("capacity_mwp")), "out_of_range")
        .when((value < p10) | (value > p90), "crossed")
        .otherwise("ok")
    )
    return delivery.withColumn("verdict", verdict)
