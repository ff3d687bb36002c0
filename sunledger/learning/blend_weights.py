"""Fit the overlay weight that minimises squared error at each horizon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from sunledger.operators.blend import (
    HANDOVER_WEIGHTS,
    Weights,
    weighted_mean,
    scheduled_weight,
)
from sunledger.operators.joins import join_summary

_ROUNDING_TOLERANCE = 1e-11


def fit_blend_weights(
    samples: DataFrame, schedule: Weights = HANDOVER_WEIGHTS
) -> DataFrame:
    """Return the optimal ``weight`` in [0, 1] per horizon, its RMSE and the fixed schedule's RMSE.

    ``samples`` has ``base_pred``, ``overlay_pred`` and ``observed_mw``. It is scanned twice because
    deriving errors from the first pass's sums would lose precision for very accurate blends.
    """
    base = col("base_pred")
    overlay = col("overlay_pred")
    observed = col("observed_mw")
    delta = overlay - base
    raw_weight = try_divide(F.sum(delta * (observed - base)), F.sum(delta * delta))
    weight = greatest(lit(0.0), least(lit(1.0), coalesce(raw_weight, lit(1.0))))
    weights = samples.groupBy("horizon_mins").agg(weight.alias("weight"))

    def rmse(overlay_weight: Column) -> Column:
        error = weighted_mean(base, overlay, overlay_weight) - observed
        return sqrt(avg(error * error))

    learned = rmse(col("weight"))
    scheduled = rmse(scheduled_weight(schedule))
    # When the weights are equal, floating-point error must not make the learned RMSE look worse.
    is_close = learned.between(
        scheduled, scheduled + _ROUNDING_TOLERANCE * (1 + scheduled)
    )
    return (
        join_summary(samples, weights, ["horizon_mins"])
        .groupBy("horizon_mins")
        .agg(
            count("*").alias("n"),
            F.max("weight").alias("weight"),
            when(is_close, scheduled).otherwise(learned).alias("learned_rmse"),
            scheduled.alias("schedule_rmse"),
        )
    )
