"""Resample regional readings to a dense half-hourly grid.

Readings are shuffled once, by region and month, and deduplicated within those partitions. Each
region-month has a *state* with its cross-month dependencies: the region's status and the reading
carried forward. This lets each month be forward-filled independently, without another shuffle.

Grid timestamps are indexed by step, the number of periods since the grid start.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    first,
    floor,
    greatest,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    make_date,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sunledger.functions.columns import ColumnOrName
from sunledger.functions.times import (
    TimestampLike,
    add_minutes,
    as_utc,
    to_utc_date,
    instant,
    seconds_between,
    year_month,
)
from sunledger.operators.joins import join_summary, stack
from sunledger.schemas import PERIOD_MINS, READING_MEASURES, REGION
from sunledger.session import shuffle_partitions
from sunledger.shares import repartition_by_row_count

USABLE_STATUSES = ("ok", "seeded")
REGION_MONTH = ("year_month", *REGION)

# Bucket regions when filling each month's leading gap, so that each task writes few files.
_REGIONS_PER_BUCKET = 512


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return each period's latest revision, with ``year_month`` and ``next_time`` in that month.

    ``repeated`` flags a revision that was ingested more than once. Outputs can be unioned and
    passed in again; a revision present in several of them counts as ingested once.
    """
    timestamp = col("datetime_gmt")
    is_deduplicated = "repeated" in readings.columns
    order_cols = [timestamp, "updated_gmt", *(["repeated"] if is_deduplicated else [])]
    month_window = Window.partitionBy(*REGION_MONTH).orderBy(*order_cols)

    def matches_previous(name: str) -> Column:
        return lag(name).over(month_window).eqNullSafe(col(name))

    is_duplicate = matches_previous("datetime_gmt") & matches_previous("updated_gmt")
    new_columns = {
        "repeated": col("repeated") if is_deduplicated else is_duplicate,
        "next_time": lead(timestamp).over(month_window),
    }
    by_month = repartition_by_row_count(
        readings.withColumn("year_month", year_month(timestamp)), *REGION_MONTH
    )
    return by_month.withColumns(new_columns).filter(
        ~col("next_time").eqNullSafe(timestamp)
    )


def summarise_months(readings: DataFrame, start: TimestampLike) -> DataFrame:
    """Aggregate ``valid_readings`` into one ``outline`` struct per region and month.

    The result is the input to ``build_month_states``.
    """
    timestamp = col("datetime_gmt")
    is_seed = timestamp == add_minutes(instant(start), PERIOD_MINS)
    seed = struct(
        *[F.max(when(is_seed, col(name))).alias(name) for name in READING_MEASURES]
    )
    summary = struct(
        F.min(timestamp).alias("first_time"),
        struct(
            *[max_by(name, timestamp).alias(name) for name in READING_MEASURES]
        ).alias("closing"),
        bool_or(timestamp == instant(start)).alias("at_start"),
        when(bool_or(is_seed), seed).alias("seed"),
        bool_or("repeated").alias("repeated"),
        bit_xor(xxhash64(timestamp, "updated_gmt", "repeated")).alias("revisions"),
    )
    return readings.groupBy(*REGION_MONTH).agg(summary.alias("outline"))


def region_status() -> Column:
    """Return an aggregate expression for a region's status, based on its monthly summaries.

    ``repeated``: a valid reading was duplicated, so the feed is not trusted. ``ok``: there is a
    reading at the grid start. ``seeded``: there is one a period later. ``unseeded``: neither.
    """
    return (
        when(bool_or("outline.repeated"), "repeated")
        .when(bool_or("outline.at_start"), "ok")
        .when(count("outline.seed") > 0, "seeded")
        .otherwise("unseeded")
    )


def is_usable() -> Column:
    """Return a predicate for regions whose ``status`` allows their readings to be used."""
    return col("status").isin(*USABLE_STATUSES)


def seed_grid_start(carry_in: Column, start: TimestampLike) -> Column:
    """Backfill the carry-in from one period later for regions with no reading at ``start``."""
    is_first_month = col("year_month") == year_month(instant(start))
    return when(is_first_month & (col("status") == "seeded"), col("seed")).otherwise(
        carry_in
    )


def _step_at_or_after(start: TimestampLike, timestamp: ColumnOrName) -> Column:
    """Return the first grid step at or after ``timestamp``."""
    return ceil(seconds_between(instant(start), timestamp) / (PERIOD_MINS * 60))


def _last_step(start: TimestampLike, end: TimestampLike) -> Column:
    if as_utc(end) < as_utc(start):
        raise ValueError(f"the grid would end at {end}, before its start at {start}")
    return lit((as_utc(end) - as_utc(start)) // timedelta(minutes=PERIOD_MINS))


def _next_month(day: Column) -> Column:
    return date_add(last_day(day), 1).cast("timestamp_ntz")


def build_month_states(
    summaries: DataFrame,
    first_time: TimestampLike,
    last_time: TimestampLike,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Build a state row for every region and every month spanned by the grid or the readings.

    The readings span ``first_time`` to ``last_time``. Each state has the month's ``outline`` (if
    any), the region's ``status``, the ``carry_in`` reading to forward-fill from, and the month's
    ``first_step`` and ``last_step`` on the grid. Unusable regions get a carry-in of zeros.
    """

    def to_month_index(timestamp: datetime) -> Column:
        return lit(12 * timestamp.year + timestamp.month - 1)

    bounds = list(map(as_utc, (first_time, last_time, start, end)))
    months = explode(sequence(to_month_index(min(bounds)), to_month_index(max(bounds))))
    month_start = make_date(expr("int(month div 12)"), col("month") % 12 + 1, lit(1))
    summary_entries = collect_list(
        when(col("outline").isNotNull(), struct("year_month", "outline"))
    )
    regions = summaries.groupBy(*REGION).agg(
        region_status().alias("status"),
        first("outline.seed", ignorenulls=True).alias("seed"),
        map_from_entries(summary_entries).alias("outlines"),
    )

    region_window = Window.partitionBy(*REGION).orderBy("month")
    preceding_window = region_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = seed_grid_start(
        last("outline.closing", ignorenulls=True).over(preceding_window), start
    )
    zeros = struct(*[lit(0.0).alias(name) for name in READING_MEASURES])
    first_step = greatest(
        _step_at_or_after(start, month_start.cast("timestamp_ntz")), lit(0)
    )
    last_step = least(
        _step_at_or_after(start, _next_month(month_start)) - 1, _last_step(start, end)
    )
    return (
        regions.withColumn("month", months)
        .withColumn("year_month", year_month(month_start))
        .withColumn("outline", try_element_at("outlines", "year_month"))
        .select(
            *REGION_MONTH,
            "outline",
            "status",
            when(is_usable(), carry_in).otherwise(zeros).alias("carry_in"),
            first_step.alias("first_step"),
            last_step.alias("last_step"),
        )
    )


def region_time_grid(intervals: DataFrame, start: TimestampLike) -> DataFrame:
    """Explode each inclusive ``first_step`` to ``last_step`` interval into one row per period."""
    timestamp = add_minutes(instant(start), col("step") * PERIOD_MINS).alias(
        "datetime_gmt"
    )
    return (
        intervals.filter(col("first_step") <= col("last_step"))
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .select(timestamp, *intervals.drop("first_step", "last_step").columns)
    )


def asof_fill_grid(
    readings: DataFrame, states: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Forward-fill every half hour of the months in ``states``, with no staleness limit.

    ``states`` comes from ``build_month_states``. ``readings`` must be the valid readings of usable
    regions in those months, with their ``status``. The carry-in fills the gap before a month's
    first reading. Whole rows are carried forward, so nulls are not filled from earlier readings.
    """

    def get_effective_step(time_col: str) -> Column:
        """Return the first step a reading applies to. Seeded regions keep step 0 for the seed."""
        return greatest(
            _step_at_or_after(start, time_col), (col("status") == "seeded").cast("long")
        )

    valid_until = coalesce("next_time", _next_month(to_utc_date("datetime_gmt")))
    reading_intervals = readings.withColumns(
        {
            "first_step": get_effective_step("datetime_gmt"),
            "last_step": least(
                _step_at_or_after(start, valid_until) - 1, _last_step(start, end)
            ),
        }
    )
    first_reading_step = when(
        is_usable() & col("outline").isNotNull(),
        get_effective_step("outline.first_time"),
    )
    region_bucket = floor(col("gsp_id") / _REGIONS_PER_BUCKET)
    leading_intervals = (
        states.withColumn("last_step", least("last_step", first_reading_step - 1))
        .select("*", "carry_in.*")
        .repartition(
            shuffle_partitions(states.sparkSession), "year_month", region_bucket
        )
    )
    columns = [
        *REGION,
        *READING_MEASURES,
        "status",
        "year_month",
        "first_step",
        "last_step",
    ]
    return region_time_grid(
        stack(reading_intervals.select(columns), leading_intervals.select(columns)),
        start,
    )


def build_region_grid(
    readings: DataFrame, states: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Build the grid for ``states`` from ``valid_readings``, zero-filling unusable regions."""
    statuses = states.filter(is_usable()).select(*REGION, "status").distinct()
    return asof_fill_grid(join_summary(readings, statuses, REGION), states, start, end)


def overlapping_regions(*grids: DataFrame) -> DataFrame:
    """Return the regions and months where the time ranges of two grids overlap."""

    def get_time_ranges(grid: DataFrame) -> DataFrame:
        months = grid.groupBy(year_month("datetime_gmt").alias("year_month"), *REGION)
        return months.agg(
            F.min("datetime_gmt").alias("first"), F.max("datetime_gmt").alias("last")
        )

    previous_end = lag("last").over(Window.partitionBy(*REGION_MONTH).orderBy("first"))
    flagged = stack(*map(get_time_ranges, grids)).withColumn(
        "overlaps", col("first") <= previous_end
    )
    return flagged.filter("overlaps").select(*REGION_MONTH)
