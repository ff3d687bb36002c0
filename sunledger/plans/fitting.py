"""Jobs that fit uncertainty estimates, ensemble weights and corrections from backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, year

from sunledger.functions.times import add_minutes
from sunledger.learning.bias import cross_validate_correction
from sunledger.learning.blend_weights import fit_blend_weights
from sunledger.learning.bootstrap import mae_interval
from sunledger.learning.clustering import cluster_profiles, build_daily_profiles
from sunledger.learning.ensemble import ensemble_weights
from sunledger.learning.imputation import impute_from_national
from sunledger.learning.quantile_lines import fit_quantile_regressions
from sunledger.learning.regional_correction import (
    Correction,
    score_correction,
    train_correction,
)
from sunledger.operators import combine, scoring
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights, pair_models
from sunledger.operators.forecasts import strip_quantiles
from sunledger.operators.scoring import FORECAST, OBSERVED
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, CREATED, DAY_AHEAD, END, INTRADAY, SERIES
from sunledger.workspace import materialise, checkpoint_summary


def _load_daylight_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load delivery rows with a positive forecast ``x`` and an observed value ``y``."""
    errors = scoring.known_errors(Inputs(spark, input_dir).delivery_errors())
    return errors.filter(col(FORECAST) > 0).withColumnsRenamed(
        {FORECAST: "x", OBSERVED: "y"}
    )


def bootstrap_mae_interval(
    spark: SparkSession,
    input_dir: str,
    *,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for each model's mean absolute error by resampling whole days.

    Weather correlates errors within a day, so resampling days avoids understating the uncertainty
    of a short backtest. The result is deterministic for a given input and ``seed``.
    """
    daily_errors = scoring.error_by_day(
        Inputs(spark, input_dir).delivery_errors(), SERIES
    )
    return mae_interval(daily_errors, SERIES, confidence, resamples, seed)


def fit_ensemble_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the ensemble weights that minimise squared error for each backtest's models.

    The weights are non-negative and sum to 1. They are fitted on the periods that every model
    forecast, and ``ensemble_rmse`` is the in-sample error.
    """
    inputs = Inputs(spark, input_dir)
    case_errors = scoring.errors_by_case(inputs.delivery_errors(), BACKTEST)
    model_counts = combine.count_models(inputs.table("deliveries"), BACKTEST)
    return ensemble_weights(case_errors, model_counts, BACKTEST)


def fit_quantile_lines(
    spark: SparkSession, input_dir: str, *, levels_pct: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Fit linear quantile regressions on each model's central forecast to get calibrated intervals.

    Rows with a positive forecast are pooled over backtests and horizons. Each fit's
    ``pinball_loss`` is within 0.5 percent of the optimum.
    """
    samples = materialise(
        _load_daylight_samples(spark, input_dir).select("model", "x", "y")
    )
    return fit_quantile_regressions(samples, levels_pct)


def learn_bias_correction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear bias correction per model, evaluated by leave-one-year-out cross-validation.

    Each year's correction is fitted on the other years only. Negative corrected values are
    clipped to 0.
    """
    samples = _load_daylight_samples(spark, input_dir).filter(col(CREATED).isNotNull())
    folds = samples.select("model", year(CREATED).alias("fold_year"), "x", "y")
    return cross_validate_correction(folds, ["model"])


def learn_blend_weights(
    spark: SparkSession, input_dir: str, *, weights: Weights = HANDOVER_WEIGHTS
) -> DataFrame:
    """Fit the optimal intraday weight at each horizon, and compare it with the fixed ``weights``.

    Backtests are pooled. The weight is constrained to [0, 1] and minimises the squared error of
    the central forecast.
    """
    inputs = Inputs(spark, input_dir)
    observed = inputs.national_actuals().select(
        END, col("generation_mw").alias("observed_mw")
    )
    samples = (
        pair_models(
            strip_quantiles(inputs.table("model_forecasts")),
            DAY_AHEAD,
            INTRADAY,
            BACKTEST,
        )
        .withColumn(END, add_minutes("init_time", "horizon_mins"))
        .join(observed, END)
        .select("horizon_mins", "base_pred", "overlay_pred", "observed_mw")
        .dropna()
    )
    fitted_weights = fit_blend_weights(materialise(samples), weights)
    return fitted_weights.withColumnRenamed("weight", "intraday_weight")


def learn_regional_correction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regional forecast correction on odd days of the month and apply it to even days.

    The correction is saved and reloaded before it is applied. Returns the held-out forecasts with
    their ``corrected_mw``; the error before and after correction is written as a report.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    samples = materialise(
        Inputs(spark, input_dir)
        .regional_errors()
        .select(
            *SERIES,
            "gsp_id",
            col(CREATED).alias("init_time"),
            "horizon_mins",
            col(FORECAST).alias("forecast_mw"),
            col(OBSERVED).alias("observed_mw"),
            (dayofmonth(END) % 2 == 0).alias("held_out"),
        )
    )
    train_correction(samples.filter(~col("held_out"))).save(outputs.path("correction"))
    correction = Correction.load(spark, outputs.path("correction"))
    corrected = correction.apply(samples.filter("held_out").drop("held_out"))
    outputs.reports(held_out_error=score_correction(corrected))
    return corrected


def cluster_region_profiles(
    spark: SparkSession, input_dir: str, *, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster regions by their daily generation profile.

    A profile is the 24 hourly means normalised to sum to 1, so it is independent of region size.
    Region 0 and regions with no generation are excluded.
    """
    profiles = checkpoint_summary(
        build_daily_profiles(Inputs(spark, input_dir).region_readings())
    )
    return cluster_profiles(profiles, clusters, seed=seed)


def impute_missing_generation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing regional generation from each region's relationship to the national series.

    Returns a row for each reading that has a capacity but null generation, where the national yield
    is known. Readings missing from the input entirely are not imputed.
    """
    readings = Inputs(spark, input_dir).region_readings().drop("installedcapacity_mwp")
    return impute_from_national(materialise(readings))
