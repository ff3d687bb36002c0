"""Reconcile and compare forecasts for the same runs and periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from sunledger.functions.times import horizon_mins
from sunledger.operators.joins import stack
from sunledger.schemas import (
    CREATED,
    DELIVERY_NAMES,
    END,
    NATIONAL_GSP_ID,
    QUANTILES,
    SERIES,
)


def check_delivery(
    delivered_df: DataFrame,
    expected_df: DataFrame,
    paired: DataFrame,
    keys: Sequence[str],
    tolerance_mw: float,
) -> DataFrame:
    """Reconcile delivered and expected rows, returning a ``verdict`` per run, horizon and quantile.

    Both use the delivery schema; ``paired`` holds the blend inputs. A single aggregation aligns all
    three, counts duplicates and retains delivered rows with null timestamps.
    """
    group_keys = [*keys, "init_time", "horizon_mins"]

    def prefix_columns(delivery: DataFrame, side: str) -> DataFrame:
        value_columns = [
            col(column).alias(f"{side}_{name}")
            for name, column in DELIVERY_NAMES.items()
        ]
        time_columns = col(CREATED).alias("init_time"), horizon_mins(
            CREATED, END
        ).alias("horizon_mins")
        return delivery.select(
            *keys, *time_columns, *value_columns, lit(1).alias(f"{side}_row")
        )

    def compare_quantile(name: str) -> Column:
        expected = col(f"expected_{name}")
        delivered = col(f"delivered_{name}")
        is_match = expected.eqNullSafe(delivered) | (
            F.abs(expected - delivered) <= tolerance_mw
        )
        verdict = (
            when(col("copies") == 0, "absent")
            .when(~col("is_due"), "unexpected")
            .when(col("copies") > 1, "repeated")
            .when(is_match, "ok")
            .otherwise("differs")
        )
        return struct(
            lit(name).alias("quantile_name"),
            col(f"overlay_{name}").alias("intraday_mw"),
            col(f"base_{name}").alias("day_ahead_mw"),
            expected.alias("expected_mw"),
            delivered.alias("delivered_mw"),
            "copies",
            verdict.alias("verdict"),
        )

    sides = ("overlay", "base", "expected", "delivered")
    value_columns = [f"{side}_{name}" for side in sides for name in QUANTILES]
    return (
        stack(
            paired,
            prefix_columns(expected_df, "expected"),
            prefix_columns(delivered_df, "delivered"),
        )
        .groupBy(*group_keys)
        .agg(
            *[F.min(name).alias(name) for name in value_columns],
            count("delivered_row").alias("copies"),
            (count("expected_row") > 0).alias("is_due"),
        )
        .filter(col("is_due") | (col("copies") > 0))
        .select(*group_keys, inline(array(*map(compare_quantile, QUANTILES))))
    )


def comparison_scores(observed: str, **forecasts: str) -> dict[str, Column]:
    """Build ``<name>_mae`` and ``<name>_mbe`` aggregates for forecast columns on the same rows."""
    scores = {}
    for name, forecast in forecasts.items():
        error = col(forecast) - col(observed)
        scores |= {f"{name}_mae": avg(F.abs(error)), f"{name}_mbe": avg(error)}
    return {name: score.alias(name) for name, score in scores.items()}


def sum_regional_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the ``national`` and ``summed`` regional forecasts for each run and target with both.

    ``forecasts`` holds each region's ``pred`` and ``capacity_mwp``. The regional sum is divided by
    ``coverage``, the fraction of national capacity in the forecast regions.
    """
    is_national = col("gsp_id") == NATIONAL_GSP_ID

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    coverage = sum_if("capacity_mwp", ~is_national) / sum_if(
        "capacity_mwp", is_national
    )
    totals = forecasts.groupBy(*SERIES, "horizon_mins", "target").agg(
        coverage.alias("coverage"),
        sum_if("pred", is_national).alias("national"),
        (sum_if("pred", ~is_national) / coverage).alias("summed"),
    )
    return totals.filter(col("coverage").isNotNull())


def earlier_forecasts(deliveries: DataFrame) -> DataFrame:
    """Return the mean per ``earlier_model``, init and target from the first backtest with data."""
    run_columns = [col("model").alias("earlier_model"), col(CREATED).alias("init_time")]
    return (
        deliveries.filter(col("generation_mw").isNotNull())
        .groupBy("backtest_id", *run_columns, col(END).alias("target"))
        .agg(avg("generation_mw").alias("mean"))
        .groupBy("earlier_model", "init_time", "target")
        .agg(min_by("mean", "backtest_id").alias("earlier"))
    )
