"""End-to-end jobs for the two legacy releases: the hourly model, plus intraday from a cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger.functions.numbers import NIGHT_THRESHOLD
from sunledger.functions.times import TimestampLike, instant
from sunledger.operators import combine, delivery, hourly
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights, pair_models
from sunledger.operators.forecasts import strip_quantiles
from sunledger.operators.joins import stack
from sunledger.plans.blend_steps import (
    HISTORY_END,
    POINT_CUTOVER,
    QUANTILE_CUTOVER,
    Blender,
    load_variant_runs,
)
from sunledger.plans.hourly_model import shards_to_mw
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, CREATED, DELIVERY_ORDER, HOURLY, INTRADAY


def _pair_hourly_with_intraday(hourly_mw: DataFrame, intraday: DataFrame) -> DataFrame:
    forecasts = stack(
        hourly_mw.withColumns({"model": lit(HOURLY), "run_id": lit(0)}),
        intraday.withColumn("model", lit(INTRADAY)),
    )
    return pair_models(forecasts, HOURLY, INTRADAY, BACKTEST)


def _export_delivery(
    delivery_df: DataFrame, cutover: TimestampLike, outputs: Outputs
) -> DataFrame:
    flagged_df = delivery_df.withColumn("blended", col(CREATED) >= instant(cutover))
    return outputs.export("delivery", flagged_df, BACKTEST, DELIVERY_ORDER, "gzip")


def legacy_shards_to_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutover: TimestampLike = QUANTILE_CUTOVER,
    end: TimestampLike = HISTORY_END,
    weights: Weights = HANDOVER_WEIGHTS,
    night_threshold: float = NIGHT_THRESHOLD,
) -> DataFrame:
    """Rebuild the legacy quantile release from cross-validation shards and intraday runs.

    Shards are converted to half-hourly MW. The two intraday variants are merged, preferring the run
    with satellite input on conflict, and blended in from the cutover onwards. Returns the legacy
    quantile delivery, with runs at or after the cutover flagged ``blended``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    actuals = inputs.national_actuals()
    shards = hourly.identify_shards(inputs.table("shard_rows"))
    merged = combine.union_distinct(
        load_variant_runs(inputs, outputs), BACKTEST, preferred=INTRADAY
    )
    paired = _pair_hourly_with_intraday(
        shards_to_mw(shards, actuals, night_threshold),
        combine.deduplicate_runs_by_init(merged, BACKTEST, preferred=INTRADAY),
    )
    blended = Blender(outputs, weights).after_cutover(paired, cutover, end)
    return _export_delivery(
        delivery.format_probabilistic(blended, actuals, BACKTEST), cutover, outputs
    )


def legacy_point_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutover: TimestampLike = POINT_CUTOVER,
    end: TimestampLike = HISTORY_END,
    weights: Weights = HANDOVER_WEIGHTS,
    night_threshold: float = NIGHT_THRESHOLD,
) -> DataFrame:
    """Rebuild the oldest release, which had only central forecasts and blended without fallback.

    Shards need only a central value to count as complete. At or after the cutover, a missing
    intraday forecast produces a null in the delivery.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    actuals = inputs.national_actuals()
    shards = hourly.identify_shards(strip_quantiles(inputs.table("shard_rows")))
    intraday = strip_quantiles(inputs.table("model_forecasts")).filter(
        col("model") == INTRADAY
    )
    paired = _pair_hourly_with_intraday(
        shards_to_mw(shards, actuals, night_threshold), intraday
    )
    blended = Blender(outputs, weights).strictly_after_cutover(paired, cutover, end)
    return _export_delivery(
        delivery.format_point(blended, actuals, BACKTEST), cutover, outputs
    )
