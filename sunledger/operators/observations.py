"""Convert raw generation readings and their revisions into regular time series.

A reading's ``datetime_gmt`` is the end of its period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from sunledger.functions.numbers import percent_of
from sunledger.functions.times import (
    TimestampLike,
    add_minutes,
    to_utc_date,
    instant,
    minutes_between,
    week_index,
)
from sunledger.operators.series import with_next, with_position
from sunledger.schemas import (
    END,
    NATIONAL_GSP_ID,
    PERIOD_HOURS,
    PERIOD_MINS,
    READING_MEASURES,
    REGION,
    START,
)
from sunledger.shares import repartition_by_row_count


def latest_readings(
    readings: DataFrame, keys: Sequence[str] = REGION, *, partitioned: bool = False
) -> DataFrame:
    """Deduplicate readings to the latest revision of each period, preserving its null values.

    Rows with the same revision must be identical. Few periods are revised, so map-side aggregation
    would hold a whole input split in memory and barely reduce the shuffle. Set ``partitioned`` to
    skip the shuffle if the input is already partitioned by the period keys or a subset of them.
    """
    period_keys = [*keys, "datetime_gmt"]
    if not partitioned:
        readings = repartition_by_row_count(readings, *period_keys)
    value_cols = [name for name in readings.columns if name not in period_keys]
    return readings.groupBy(*period_keys).agg(
        *[max_by(name, "updated_gmt").alias(name) for name in value_cols]
    )


def normalise_actuals(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw readings and convert them to observed periods with start and end times."""
    return readings_to_periods(latest_readings(readings, keys), keys)


def readings_to_periods(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert already deduplicated readings to observed periods with start and end times."""
    return readings.select(
        *keys,
        add_minutes("datetime_gmt", -PERIOD_MINS).alias(START),
        col("datetime_gmt").alias(END),
        *READING_MEASURES,
    )


def actuals_to_readings(actuals: DataFrame) -> DataFrame:
    """Convert observed periods, which have no revision time, to national readings.

    Duplicate periods are resolved by keeping the row with the highest generation.
    """
    return (
        actuals.filter(col(END).isNotNull())
        .groupBy(col(END).alias("datetime_gmt"))
        .agg(F.max(struct(*READING_MEASURES)).alias("measures"))
        .select(lit(NATIONAL_GSP_ID).alias("gsp_id"), "datetime_gmt", "measures.*")
        .withColumn("updated_gmt", col("datetime_gmt"))
    )


def trim_contiguous_readings(
    readings: DataFrame, keys: Sequence[str] = REGION
) -> DataFrame:
    """Drop the interior rows of contiguous ranges of non-null generation, which is most rows.

    In the remaining rows, ``is_good`` flags non-null generation and ``follows`` flags a good
    reading followed by another within one period.
    """
    valid_time = when(col("generation_mw").isNotNull(), col("datetime_gmt"))
    week_window = Window.partitionBy(*keys, "_week").orderBy("datetime_gmt")

    def is_contiguous(earlier: Column, later: Column) -> Column:
        return coalesce(minutes_between(earlier, later) <= PERIOD_MINS, lit(False))

    return (
        readings.withColumn("_week", week_index("datetime_gmt"))
        .select(
            *keys,
            "datetime_gmt",
            valid_time.isNotNull().alias("is_good"),
            is_contiguous(valid_time, lead(valid_time).over(week_window)).alias(
                "follows"
            ),
            is_contiguous(lag(valid_time).over(week_window), valid_time).alias(
                "_preceded"
            ),
        )
        .filter(~(col("follows") & col("_preceded")))
        .drop("_preceded")
    )


def find_outages(
    trimmed: DataFrame, until: TimestampLike, keys: Sequence[str] = REGION
) -> DataFrame:
    """Find gaps in generation data longer than one period, measuring open gaps up to ``until``.

    ``null_readings`` counts the readings in each gap with null generation. The input comes from
    ``trim_contiguous_readings`` and is scanned twice.
    """
    non_null_readings = with_position(trimmed, keys, "datetime_gmt").filter("is_good")
    next_time = col("next.datetime_gmt")
    next_position = coalesce("next.position", col("positions") + 1)
    return (
        with_next(non_null_readings, keys, "datetime_gmt", ["datetime_gmt", "position"])
        .filter(~col("follows"))
        .select(
            *keys,
            col("datetime_gmt").alias("last_good_time"),
            next_time.alias("next_good_time"),
            minutes_between("datetime_gmt", coalesce(next_time, instant(until))).alias(
                "gap_mins"
            ),
            (next_position - col("position") - 1).alias("null_readings"),
        )
        .filter(col("gap_mins") > PERIOD_MINS)
    )


def reconcile_national(readings: DataFrame) -> DataFrame:
    """Compare the national estimate's daily energy and utilisation with the regional totals.

    Only periods where both sides have non-null generation and positive capacity are compared.
    """
    is_national = col("gsp_id") == NATIONAL_GSP_ID
    side_filters = {"national": is_national, "regional": ~is_national}
    period_totals = (
        readings.filter(col("generation_mw").isNotNull() & (col("capacity_mwp") > 0))
        .groupBy("datetime_gmt")
        .agg(
            *[
                F.sum(when(condition, col(measure))).alias(f"{side}_{unit}")
                for side, condition in side_filters.items()
                for measure, unit in [("generation_mw", "mw"), ("capacity_mwp", "mwp")]
            ]
        )
        .dropna()
    )
    energy = [
        (F.sum(f"{side}_mw") * PERIOD_HOURS).alias(f"{side}_mwh")
        for side in side_filters
    ]
    utilisation = [
        percent_of(F.sum(f"{side}_mw"), F.sum(f"{side}_mwp")).alias(
            f"{side}_utilisation"
        )
        for side in side_filters
    ]
    return (
        period_totals.groupBy(to_utc_date("datetime_gmt").alias("period_date"))
        .agg(count("*").alias("periods"), *energy, *utilisation)
        .withColumn("energy_ratio", try_divide("regional_mwh", "national_mwh"))
    )
