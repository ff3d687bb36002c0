"""Filter and reshape long-format forecast tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from sunledger.functions.columns import ColumnOrName, as_column
from sunledger.functions.times import TimestampLike, instant
from sunledger.schemas import QUANTILES


def quantile_columns(forecasts: DataFrame, prefix: str = "") -> list[str]:
    """Return the quantile names present: all three, or only ``pred`` for a point forecast."""
    return [name for name in QUANTILES if prefix + name in forecasts.columns]


def strip_quantiles(forecasts: DataFrame) -> DataFrame:
    """Reduce a probabilistic forecast to its central value."""
    return forecasts.drop("p10", "p90")


def drop_empty_rows(forecasts: DataFrame) -> DataFrame:
    """Drop rows where every quantile is null."""
    return forecasts.filter(coalesce(*quantile_columns(forecasts)).isNotNull())


def init_within(
    start: TimestampLike | None, end: TimestampLike | None, include_end: bool = False
) -> Column:
    """Return a predicate for init times between ``start`` and ``end``; ``None`` is unbounded."""
    init_time = col("init_time")
    condition = lit(True)
    if start is not None:
        condition &= init_time >= instant(start)
    if end is not None:
        condition &= (
            init_time <= instant(end) if include_end else init_time < instant(end)
        )
    return condition


def filter_init_window(
    forecasts: DataFrame,
    start: TimestampLike | None,
    end: TimestampLike | None,
    include_end: bool = False,
) -> DataFrame:
    """Filter to the runs that satisfy ``init_within``."""
    return forecasts.filter(init_within(start, end, include_end))


def deduplicate_forecasts(
    forecasts: DataFrame, keys: Sequence[str] = (), order: ColumnOrName = "run_id"
) -> DataFrame:
    """Deduplicate by run and horizon, keeping the row with the lowest ``order``, nulls included."""
    return forecasts.groupBy(*keys, "init_time", "horizon_mins").agg(
        *[min_by(name, order).alias(name) for name in quantile_columns(forecasts)]
    )


def pivot_quantiles(
    long_df: DataFrame,
    keys: Sequence[str] = (),
    order: ColumnOrName = "value",
    keep_empty: bool = False,
) -> DataFrame:
    """Pivot long-format values into quantile columns, taking the first non-null by ``order``.

    Rows where every quantile is null are dropped unless ``keep_empty`` is set.
    """
    sort_key = when(col("value").isNotNull(), as_column(order))
    quantile_aggs = [
        min_by("value", when(col("quantile_name") == name, sort_key)).alias(name)
        for name in QUANTILES
    ]
    pivoted = long_df.groupBy(*keys, "init_time", "horizon_mins").agg(*quantile_aggs)
    return pivoted if keep_empty else drop_empty_rows(pivoted)
