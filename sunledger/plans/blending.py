"""Jobs that combine the forecasts of two models."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.times import TimestampLike
from sunledger.operators import blend, combine
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.forecasts import filter_init_window, strip_quantiles
from sunledger.plans.blend_steps import (
    HISTORY_END,
    POINT_CUTOVER,
    QUANTILE_CUTOVER,
    WINDOW_END,
    WINDOW_START,
    Blender,
    load_variant_runs,
)
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, DAY_AHEAD, INTRADAY, LONG_RANGE, RUN_ORDER


def _pair_with_intraday(spark: SparkSession, input_dir: str, base: str) -> DataFrame:
    forecasts = Inputs(spark, input_dir).table("model_forecasts")
    return blend.pair_models(forecasts, base, INTRADAY, BACKTEST)


def blend_intraday_day_ahead(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Blend intraday into day-ahead forecasts for runs with init times in ``[start, end)``.

    Uses intraday where available and transitions to day-ahead according to ``weights``. Horizon 0
    is backfilled from the previous run unless that run is older than ``max_gap_mins``. Rows with no
    values are dropped.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    paired = _pair_with_intraday(spark, input_dir, DAY_AHEAD)
    blended = Blender(outputs, weights, max_gap_mins=max_gap_mins).within(
        paired, start, end
    )
    return outputs.export("blended", blended, BACKTEST, RUN_ORDER, "gzip")


def blend_with_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutover: TimestampLike = QUANTILE_CUTOVER,
    end: TimestampLike = HISTORY_END,
    weights: Weights = HANDOVER_WEIGHTS,
) -> DataFrame:
    """Blend intraday into the long-range model from ``cutover`` onwards, keeping earlier history.

    Uses the same rules as ``blend_intraday_day_ahead``. Runs after ``end`` are dropped, and the
    ``blended`` column distinguishes blended rows from historical ones.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    paired = _pair_with_intraday(spark, input_dir, LONG_RANGE)
    spliced = Blender(outputs, weights).after_cutover(paired, cutover, end)
    return outputs.export("blended", spliced, BACKTEST, RUN_ORDER, "gzip")


def blend_with_history_strict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutover: TimestampLike = POINT_CUTOVER,
    end: TimestampLike = HISTORY_END,
    weights: Weights = HANDOVER_WEIGHTS,
) -> DataFrame:
    """Append the legacy central-only blend to the long-range model's history.

    There is no fallback: missing intraday values at intraday horizons stay null, so gaps remain
    visible. Every run has a row for every horizon in its backtest.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    central = strip_quantiles(Inputs(spark, input_dir).table("model_forecasts"))
    paired = blend.pair_models(central, LONG_RANGE, INTRADAY, BACKTEST)
    spliced = Blender(outputs, weights).strictly_after_cutover(paired, cutover, end)
    return outputs.export("blended", spliced, BACKTEST, RUN_ORDER)


def overlay_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine the models without weights, using intraday where available, otherwise day-ahead."""
    aligned = blend.align_models(
        _pair_with_intraday(spark, input_dir, DAY_AHEAD), BACKTEST
    )
    return blend.overlay_forecasts(aligned, BACKTEST)


def audit_blend(
    spark: SparkSession, input_dir: str, *, weights: Weights = HANDOVER_WEIGHTS
) -> DataFrame:
    """Return each blended value with both of its inputs and its origin.

    ``origin`` is a model name, ``weighted``, ``missing``, or ``lost`` if an intraday value was
    blended with a missing day-ahead value. Includes all day-ahead runs and does not backfill
    horizon 0.
    """
    paired = _pair_with_intraday(spark, input_dir, DAY_AHEAD)
    aligned = blend.align_models(paired, BACKTEST)
    unweighted = blend.find_unweighted_horizons(paired, BACKTEST, weights)
    blended = blend.blend_forecasts(aligned, BACKTEST, weights, unweighted)
    return blend.build_blend_audit(blended, BACKTEST, DAY_AHEAD, INTRADAY)


def stale_zero_horizons(
    spark: SparkSession,
    input_dir: str,
    *,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
) -> DataFrame:
    """List blended runs whose horizon 0 is backfilled from a run not exactly 30 minutes earlier.

    After a gap, the backfilled value has a different target time, such as noon instead of
    midnight. Use the result to decide whether a backtest needs ``max_gap_mins``.
    """
    combined = filter_init_window(overlay_forecasts(spark, input_dir), start, end)
    return blend.find_stale_zero_horizons(strip_quantiles(combined), BACKTEST)


def merge_model_variants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate the intraday runs made with and without satellite input.

    Keeps the first stored copy of identical runs. Runs that share an init time but differ in any
    value are all kept in full. Init times present in both variants are reported.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    merged = combine.union_distinct(
        load_variant_runs(Inputs(spark, input_dir), outputs), BACKTEST
    )
    return outputs.export(
        "merged", merged, BACKTEST, ["init_time", "run_id", "horizon_mins"]
    )
