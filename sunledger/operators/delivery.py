"""Convert forecasts to the customer delivery schema.

Capacity is always joined on the init time, as that is the value known when the forecast was made.
Runs with no matching observed period at their init time are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from sunledger.functions.numbers import (
    NIGHT_THRESHOLD,
    QUANTILE_DELIVERY_NIGHT_THRESHOLD,
    clamp_night,
)
from sunledger.functions.times import add_minutes
from sunledger.operators.forecasts import (
    drop_empty_rows,
    quantile_columns,
    strip_quantiles,
)
from sunledger.schemas import (
    CREATED,
    DELIVERY_COLUMNS,
    DELIVERY_NAMES,
    END,
    PERIOD_MINS,
    START,
)


def add_period_bounds(
    forecasts: DataFrame, target_is_start: Column | bool = False
) -> DataFrame:
    """Add period start and end columns; init + horizon is the end unless ``target_is_start``."""
    offset_mins = when(lit(target_is_start), PERIOD_MINS).otherwise(0)
    mins_to_end = col("horizon_mins").cast("long") + offset_mins
    return forecasts.withColumns(
        {
            START: add_minutes("init_time", mins_to_end - PERIOD_MINS),
            END: add_minutes("init_time", mins_to_end),
        }
    )


def attach_capacity(
    forecasts: DataFrame,
    actuals: DataFrame,
    columns: Sequence[str] = ("capacity_mwp",),
    how: str = "inner",
) -> DataFrame:
    """Join ``columns`` from the observed period ending at the init time.

    The join key also includes ``gsp_id`` if ``actuals`` has that column.
    """
    region_keys = ["gsp_id"] if "gsp_id" in actuals.columns else []
    actuals_at_init = actuals.select(
        *region_keys, col(END).alias("init_time"), *columns
    )
    return forecasts.join(actuals_at_init, [*region_keys, "init_time"], how).select(
        *forecasts.columns, *columns
    )


def unnormalise(
    forecasts: DataFrame,
    actuals: DataFrame,
    threshold: float = NIGHT_THRESHOLD,
    normalised: Column | bool = True,
) -> DataFrame:
    """Convert fractions of installed capacity to MW, zeroing night-time noise first.

    Rows for which ``normalised`` is false are already in MW. ``actual_mw`` is the generation
    observed at the init time.
    """

    def to_mw(name: str) -> Column:
        scaled = clamp_night(name, threshold) * col("installedcapacity_mwp")
        return when(lit(normalised), scaled).otherwise(col(name))

    return (
        attach_capacity(forecasts, actuals, ["installedcapacity_mwp", "generation_mw"])
        .withColumns({name: to_mw(name) for name in quantile_columns(forecasts)})
        .withColumnRenamed("generation_mw", "actual_mw")
        .drop("installedcapacity_mwp")
    )


def to_delivery_schema(
    forecasts: DataFrame,
    keys: Sequence[str] = (),
    target_is_start: Column | bool = False,
) -> DataFrame:
    """Rename and reorder MW forecast columns to the delivery schema, skipping absent columns."""
    column_mapping = {"init_time": CREATED, **DELIVERY_NAMES}
    renamed = add_period_bounds(forecasts, target_is_start).withColumnsRenamed(
        column_mapping
    )
    return renamed.select(
        *keys, *[name for name in DELIVERY_COLUMNS if name in renamed.columns]
    )


def format_delivery(
    forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert forecasts to the current delivery format, with quantiles and capacity.

    Rows with no capacity or no forecast value are dropped.
    """
    with_capacity = attach_capacity(drop_empty_rows(forecasts), actuals)
    return to_delivery_schema(
        with_capacity.filter(col("capacity_mwp").isNotNull()), keys
    )


def runs_without_capacity(
    forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the runs that ``format_delivery`` would drop for missing capacity at init time."""
    runs = attach_capacity(
        forecasts.select(*keys, "init_time").distinct(), actuals, how="left"
    )
    return runs.filter(col("capacity_mwp").isNull()).drop("capacity_mwp")


def format_point(
    forecasts: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = (),
    normalised: Column | bool = False,
    threshold: float = NIGHT_THRESHOLD,
) -> DataFrame:
    """Convert normalised or MW forecasts to the legacy point format, preserving null values."""
    forecasts_mw = unnormalise(
        strip_quantiles(forecasts), actuals, threshold, normalised
    )
    return to_delivery_schema(forecasts_mw, keys)


def format_probabilistic(
    forecasts: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = (),
    normalised: Column | bool = False,
    target_is_start: Column | bool = False,
    threshold: float = QUANTILE_DELIVERY_NIGHT_THRESHOLD,
) -> DataFrame:
    """Convert normalised or MW forecasts to the legacy quantile format, which has no capacity.

    Rows with no forecast value are dropped.
    """
    forecasts_mw = drop_empty_rows(
        unnormalise(forecasts, actuals, threshold, normalised)
    )
    return to_delivery_schema(forecasts_mw, keys, target_is_start)
