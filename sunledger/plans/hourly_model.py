"""Jobs for the hourly model, which forecasts fractions of installed capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger.functions.numbers import NIGHT_THRESHOLD
from sunledger.operators import hourly, scoring
from sunledger.operators.delivery import unnormalise
from sunledger.operators.forecasts import strip_quantiles
from sunledger.operators.hourly import FOLD_YEARS, HORIZON_HOURS
from sunledger.operators.wide import pivot_to_wide
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, HOURLY, HOURLY_IN_MW, RUN_ORDER, SERIES
from sunledger.sources.text_files import write_wide_csv


def _export_wide(forecasts: DataFrame, model: str, outputs: Outputs) -> DataFrame:
    stored = outputs.table("forecasts", forecasts.withColumn("model", lit(model)))
    write_wide_csv(
        pivot_to_wide(stored, SERIES, bare_hours=True), outputs.path("wide"), SERIES
    )
    return stored.drop("model")


def shards_to_mw(shards: DataFrame, actuals: DataFrame, threshold: float) -> DataFrame:
    """Assemble identified shards, interpolate to half-hourly resolution and convert to MW."""
    half_hourly = hourly.interpolate_half_hour(
        hourly.assemble_horizons(shards, BACKTEST), BACKTEST
    )
    return unnormalise(half_hourly.drop("interpolated"), actuals, threshold)


def hourly_shards_to_mw(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = FOLD_YEARS,
    horizons: Sequence[int] = HORIZON_HOURS,
    night_threshold: float = NIGHT_THRESHOLD,
) -> DataFrame:
    """Convert cross-validation shards to half-hourly MW forecasts and write them as wide CSV.

    Complete held-out runs are interpolated, zeroed at night and scaled by the installed capacity at
    init time. Runs with no reading at init time are dropped; ``actual_mw`` is that reading's generation.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    shards = hourly.identify_shards(inputs.table("shard_rows"), years, horizons)
    forecasts_mw = shards_to_mw(shards, inputs.national_actuals(), night_threshold)
    return _export_wide(forecasts_mw, HOURLY_IN_MW, outputs)


def assemble_cv_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = FOLD_YEARS,
    horizons: Sequence[int] = HORIZON_HOURS,
    central_only: bool = False,
) -> DataFrame:
    """Combine per-horizon, per-year shards into complete held-out runs and write them as wide CSV.

    With ``central_only``, quantile columns are dropped and excluded from the completeness check.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    shards = hourly.identify_shards(
        Inputs(spark, input_dir).table("shard_rows"), years, horizons
    )
    if central_only:
        shards = strip_quantiles(shards)
    return _export_wide(hourly.assemble_horizons(shards, BACKTEST), HOURLY, outputs)


def cv_shard_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    years: Sequence[int] = FOLD_YEARS,
    horizons: Sequence[int] = HORIZON_HOURS,
) -> DataFrame:
    """Report missing or incomplete shards that would cause runs to be dropped during assembly.

    Returns one row per backtest, year and horizon. ``absent_inits`` counts the held-out init times
    present at horizon 0 but missing from the shard.
    """
    shard_rows = Inputs(spark, input_dir).table("shard_rows")
    return hourly.shard_coverage(shard_rows, BACKTEST, years, horizons)


def interpolate_half_hours(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsample hourly forecasts to half-hourly by averaging adjacent horizons, and write wide CSV."""
    outputs = Outputs(spark, input_dir, output_dir)
    forecasts = Inputs(spark, input_dir).model(HOURLY)
    return _export_wide(
        hourly.interpolate_half_hour(forecasts, BACKTEST), HOURLY, outputs
    )


def unnormalise_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    night_threshold: float = NIGHT_THRESHOLD,
) -> DataFrame:
    """Convert the hourly model's forecasts to MW using the installed capacity at each init time.

    Fractions at or below ``night_threshold`` are first set to 0. Runs without a reading are dropped,
    and a reading without capacity produces nulls.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    forecasts_mw = unnormalise(
        inputs.model(HOURLY), inputs.national_actuals(), night_threshold
    )
    return outputs.export("forecasts", forecasts_mw, BACKTEST, RUN_ORDER)


def lagged_mae(
    spark: SparkSession, input_dir: str, *, hours: Sequence[int] = scoring.LAGGED_HOURS
) -> DataFrame:
    """Compute a quick MAE estimate for the hourly model by lagging runs instead of joining on time.

    For each ``h`` in ``hours``, a run's observed generation is compared with the forecast made
    ``2 * h`` runs earlier, regardless of gaps between runs.
    """
    inputs = Inputs(spark, input_dir)
    forecasts_mw = unnormalise(inputs.model(HOURLY), inputs.national_actuals())
    return scoring.lagged_mae(forecasts_mw, BACKTEST, hours)
