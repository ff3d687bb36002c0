"""Summary statistics for observed series: national by default, or per region with ``keys``.

The input must contain only valid readings. Calendar fields are derived from the period end, so a
period that ends at midnight belongs to the new day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_format,
    dayofyear,
    get,
    hour,
    lit,
    max_by,
    min_by,
    month,
    posexplode,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from sunledger.functions.numbers import capacity_utilisation, for_ranking, percent_of
from sunledger.functions.times import add_minutes, to_utc_date
from sunledger.operators.joins import join_summaries
from sunledger.operators.quantiles import exact_quantiles, approx_quantile_bounds
from sunledger.schemas import PERIOD_HOURS, PERIOD_MINS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def calendar_features(df: DataFrame, time_col: str = "datetime_gmt") -> DataFrame:
    """Add the date, hour, month, year, day of the year and weekday name of ``time_col``."""
    date = to_utc_date(time_col)
    return df.withColumns(
        {
            "period_date": date,
            "hour_of_day": hour(time_col),
            "month_no": month(date),
            "year_no": year(date),
            "day_of_year": dayofyear(date),
            "day_name": date_format(date, "EEEE"),
        }
    )


def describe_series(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute descriptive statistics for generation and utilisation.

    Returns the count, mean, sample standard deviation, min, max and exact quartiles.
    ``readings`` is read four times. The quantile sketches for both measures share one shuffle.
    """
    utilisation = capacity_utilisation().alias("capacity_utilisation")
    measures = readings.select(*keys, "generation_mw", utilisation)
    values, bounds = (
        wide_df.unpivot(list(keys), None, "measure_name", "value")
        for wide_df in (measures, approx_quantile_bounds(measures, keys, QUARTILES))
    )
    group_keys = [*keys, "measure_name"]
    stats = values.groupBy(*group_keys).agg(
        count("value").alias("n"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = exact_quantiles(values, group_keys, "value", QUARTILES, sketched=bounds)
    return join_summaries(stats, quartiles, keys=group_keys).select(
        *group_keys,
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def coverage() -> list[Column]:
    """Return aggregates for the first period start, last period end and number of ``periods``."""
    return [
        add_minutes(F.min("datetime_gmt"), -PERIOD_MINS).alias("first_start"),
        F.max("datetime_gmt").alias("last_end"),
        count("*").alias("periods"),
    ]


def capacity_growth() -> Column:
    """Return an aggregate for the compound annual growth rate of installed capacity.

    Growth is measured from the first reading to the last, over their difference in calendar years.
    """
    ratio = try_divide(
        max_by("installedcapacity_mwp", "datetime_gmt"),
        min_by("installedcapacity_mwp", "datetime_gmt"),
    )
    years = year(F.max("datetime_gmt")) - year(F.min("datetime_gmt"))
    growth = F.pow(ratio, try_divide(lit(1), years)) - 1
    return when(ratio >= 0, growth).alias("annual_growth")


def daylight_hours() -> Column:
    """Return an aggregate for the mean hours of positive generation per date with a reading.

    The result is null if no period has positive generation.
    """
    daylight_count = count_if(col("generation_mw") > 0)
    hours = try_divide(
        daylight_count * PERIOD_HOURS, count_distinct(to_utc_date("datetime_gmt"))
    )
    return when(daylight_count > 0, hours).alias("daylight_hours")


def series_overview(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute coverage, capacity growth and daylight hours per series in a single pass."""
    return readings.groupBy(*keys).agg(*coverage(), capacity_growth(), daylight_hours())


def yearly_energy(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute energy, mean generation, mean utilisation and maximum installed capacity per year."""
    total_mw = coalesce(F.sum("generation_mw"), lit(0.0))
    return readings.groupBy(*keys, year("datetime_gmt").alias("year_no")).agg(
        (total_mw * PERIOD_HOURS / 1000).alias("energy_gwh"),
        avg("generation_mw").alias("mean_generation_mw"),
        avg(capacity_utilisation()).alias("mean_utilisation"),
        F.max("installedcapacity_mwp").alias("max_installed_mwp"),
    )


def year_on_year(
    yearly: DataFrame,
    change_columns: Mapping[str, tuple[str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the change in selected metrics since the previous year present in the data.

    ``change_columns`` maps each metric to the names of its absolute and percentage change columns.
    """
    metrics = [name for name in yearly.columns if name not in (*keys, "year_no")]
    change_exprs = []
    for metric, (change_col, pct_col) in change_columns.items():
        previous = get("years", col("place") - 1)[metric]
        delta = col("year")[metric] - previous
        change_exprs += [
            delta.alias(change_col),
            percent_of(delta, previous).alias(pct_col),
        ]
    return (
        yearly.groupBy(*keys)
        .agg(sort_array(collect_list(struct("year_no", *metrics))).alias("years"))
        .select("*", posexplode("years").alias("place", "year"))
        .select(*keys, "year.*", *change_exprs)
    )


def energy_changes(yearly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add year-on-year changes in energy and installed capacity to ``yearly_energy`` output."""
    change_columns = {
        "energy_gwh": ("energy_change_gwh", "energy_change_pct"),
        "max_installed_mwp": ("capacity_change_mwp", "capacity_change_pct"),
    }
    return year_on_year(yearly, change_columns, keys)


def _is_lowest(metric: Column, tiebreaker: str, keys: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy(
        for_ranking(metric).asc_nulls_last(), tiebreaker
    )
    return (row_number().over(window) == 1) & metric.isNotNull()


def monthly_profile(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean generation and utilisation by month of year.

    The best and worst months by utilisation are flagged; ties go to the earliest month.
    """
    months = readings.groupBy(*keys, month("datetime_gmt").alias("month_no")).agg(
        avg("generation_mw").alias("mean_generation_mw"),
        avg(capacity_utilisation()).alias("mean_utilisation"),
    )
    utilisation = col("mean_utilisation")
    return months.withColumns(
        {
            "is_best": _is_lowest(-utilisation, "month_no", keys),
            "is_worst": _is_lowest(utilisation, "month_no", keys),
        }
    )


def hourly_profile(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean generation by hour of day and flag the peak; ties go to the earliest hour."""
    hours = readings.groupBy(*keys, hour("datetime_gmt").alias("hour_of_day")).agg(
        avg("generation_mw").alias("mean_generation_mw")
    )
    is_peak = _is_lowest(-col("mean_generation_mw"), "hour_of_day", keys)
    return hours.withColumn("is_peak", is_peak)


def series_extremes(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the best and worst months, their utilisation and the peak hour for each series."""

    def value_if_flagged(flag_col: str, value_col: str) -> Column:
        return when(col(flag_col), col(value_col))

    months = monthly_profile(readings, keys).select(
        *keys,
        value_if_flagged("is_best", "month_no").alias("best_month"),
        value_if_flagged("is_best", "mean_utilisation").alias("best_utilisation"),
        value_if_flagged("is_worst", "month_no").alias("worst_month"),
        value_if_flagged("is_worst", "mean_utilisation").alias("worst_utilisation"),
    )
    hours = hourly_profile(readings, keys).select(
        *keys, value_if_flagged("is_peak", "hour_of_day").alias("peak_hour")
    )
    return join_summaries(months, hours, keys=keys)
