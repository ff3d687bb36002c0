"""Jobs that score forecasts against observed generation.

Throughout, ``n`` is the number of errors, ``mae`` the mean absolute error and ``mbe`` the mean bias
error. Duplicate delivery rows are each counted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sunledger.functions.times import TimestampLike, add_minutes
from sunledger.operators import blend, combine, scoring, spot_checks, timing
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.cube import central_cells, settle_cells
from sunledger.operators.delivery import to_delivery_schema
from sunledger.operators.forecasts import strip_quantiles
from sunledger.operators.observations import latest_readings
from sunledger.plans.inputs import SCORING_FORECASTS, SCORING_READINGS, Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import (
    BACKTEST,
    CREATED,
    DAY_AHEAD,
    END,
    INTRADAY,
    REGION,
    SERIES,
)
from sunledger.session import run_concurrently, shuffle_partitions
from sunledger.sources.bucketed import write_bucketed
from sunledger.workspace import materialise, checkpoint_summary

# Earliest time at which the newer and older models are comparable.
COMPARISON_CUTOFF = "2022-01-01 00:00"


def _shared_runs(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    runs = checkpoint_summary(combine.distinct_model_runs(deliveries, BACKTEST))
    return runs, combine.common_inits(runs, BACKTEST)


def _score_by_horizon(
    delivery: DataFrame, inputs: Inputs, keys: Sequence[str] = SERIES
) -> DataFrame:
    errors = scoring.forecast_errors(
        scoring.join_actuals(delivery, inputs.national_actuals())
    )
    return scoring.error_by_horizon(errors, keys)


def compare_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    common_inits: bool = True,
    min_end: TimestampLike | None = None,
) -> DataFrame:
    """Score all models of each backtest by horizon.

    With ``common_inits``, only runs shared by all models in the backtest are scored, and their
    count is reported. Periods ending before ``min_end`` are excluded.
    """
    inputs = Inputs(spark, input_dir)
    deliveries = inputs.table("deliveries")
    if not common_inits:
        return _score_by_horizon(scoring.filter_min_target(deliveries, min_end), inputs)
    runs, common = _shared_runs(deliveries)
    outputs = Outputs(spark, input_dir, output_dir)

    def compute_scores() -> DataFrame:
        shared = combine.restrict_common_inits(deliveries, common, BACKTEST)
        return _score_by_horizon(scoring.filter_min_target(shared, min_end), inputs)

    def write_report() -> None:
        outputs.reports(common_inits=combine.count_inits(runs, common, BACKTEST))

    return run_concurrently(spark, compute_scores, write_report)[0]


def compare_models_since(
    spark: SparkSession, input_dir: str, *, min_end: TimestampLike = COMPARISON_CUTOFF
) -> DataFrame:
    """Score each model by horizon on all its runs, for periods ending at or after ``min_end``."""
    return compare_models(spark, input_dir, common_inits=False, min_end=min_end)


def error_by_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each model's error over the intraday, day-ahead and full range of horizons.

    Only shared runs are scored, and horizons within a band are weighted equally.
    """
    inputs = Inputs(spark, input_dir)
    deliveries = inputs.table("deliveries")
    shared = combine.restrict_common_inits(
        deliveries, _shared_runs(deliveries)[1], BACKTEST
    )
    return scoring.error_by_band(_score_by_horizon(shared, inputs), SERIES)


def common_init_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each model's runs and the runs shared by all models in its backtest.

    A low proportion of shared runs means a comparison on common init times has a small sample.
    """
    runs, common = _shared_runs(Inputs(spark, input_dir).table("deliveries"))
    return combine.count_inits(runs, common, BACKTEST)


def comparison_series(
    spark: SparkSession,
    input_dir: str,
    *,
    run_no: int = 121,
    init: TimestampLike | None = None,
) -> DataFrame:
    """Return each model's forecast and the actuals for one shared run per backtest.

    Selects the ``run_no``-th run shared by all models, or the last if there are fewer. If ``init``
    is set, selects the run with that init time from every model that has it.
    """
    inputs = Inputs(spark, input_dir)
    deliveries = inputs.table("deliveries")
    if init is None:
        candidates = _shared_runs(deliveries)[1]
    else:
        candidates = deliveries = spot_checks.filter_by_init(deliveries, init)
    selected_inits = checkpoint_summary(
        spot_checks.select_nth_init(candidates, run_no, BACKTEST, or_latest=True)
    )
    return spot_checks.comparison_series(
        deliveries, inputs.national_actuals(), selected_inits, BACKTEST
    )


def forecast_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the observed generation, horizon and error to each delivery row.

    Rows whose period has no reading are dropped. A null forecast or actual gives a null error.
    """
    metric_cols = [
        "horizon_hours",
        scoring.FORECAST,
        scoring.OBSERVED,
        "error_mw",
        "absolute_error_mw",
    ]
    return (
        Inputs(spark, input_dir)
        .delivery_errors()
        .select(*SERIES, CREATED, END, *metric_cols)
    )


def quantile_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score p10 and p90 by horizon: exceedance rates, interval width and pinball loss.

    Only periods with observed generation above 0 are scored, since intervals are trivially correct
    at night. A calibrated model has about 0.1 in both ``below_p10`` and ``above_p90``.
    """
    return scoring.quantile_scores(Inputs(spark, input_dir).delivery_errors(), SERIES)


def skill_against_persistence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model with a daily persistence baseline; a ratio below 1 indicates skill.

    The baseline is the same period lagged by enough whole days to cover the horizon. Both are
    scored on the same rows, by horizon.
    """
    inputs = Inputs(spark, input_dir)
    actuals = inputs.national_actuals()
    errors = scoring.forecast_errors(
        scoring.join_actuals(inputs.table("deliveries"), actuals)
    )
    return scoring.persistence_skill(errors, actuals, SERIES)


def error_by_month_and_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each model's error by month and hour of day, with -1 marking subtotal rows."""
    return scoring.error_by_month_and_hour(
        Inputs(spark, input_dir).delivery_errors(), ["model"]
    )


def model_head_to_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare a backtest's models pairwise on the forecasts that both models made.

    Unlike ``compare_models``, this keeps runs that are missing from a third model.
    """
    case_errors = scoring.errors_by_case(
        Inputs(spark, input_dir).delivery_errors(), BACKTEST
    )
    return scoring.compare_model_pairs(case_errors, BACKTEST)


def worst_forecast_days(
    spark: SparkSession, input_dir: str, *, days: int = 5
) -> DataFrame:
    """Return the days with the highest error for each model."""
    daily_errors = scoring.error_by_day(
        Inputs(spark, input_dir).delivery_errors(), SERIES
    )
    return scoring.worst_days(daily_errors, SERIES, days)


def rolling_error_trend(
    spark: SparkSession, input_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute each model's daily and rolling error to detect drift in a long backtest.

    The rolling window covers ``days`` calendar days and weights each day by its row count.
    """
    daily_errors = scoring.error_by_day(
        Inputs(spark, input_dir).delivery_errors(), SERIES
    )
    return scoring.rolling_errors(daily_errors, SERIES, days)


def blend_error_by_horizon(
    spark: SparkSession, input_dir: str, *, weights: Weights = HANDOVER_WEIGHTS
) -> DataFrame:
    """Compare the error of the blend and its two source models by horizon.

    All three series are scored on the day-ahead model's runs, using their central forecast.
    """
    inputs = Inputs(spark, input_dir)
    central = strip_quantiles(inputs.table("model_forecasts"))
    paired = blend.pair_models(central, DAY_AHEAD, INTRADAY, BACKTEST)
    aligned = materialise(blend.align_models(paired, BACKTEST))
    blended = blend.blend_forecasts(aligned, BACKTEST, weights)
    blended = blend.backfill_zero_horizon(blended, BACKTEST).withColumn(
        "series", lit("blended")
    )
    source_cols = [
        col("base_pred").alias(DAY_AHEAD),
        col("overlay_pred").alias(INTRADAY),
    ]
    unblended = aligned.unpivot(
        [*BACKTEST, "init_time", "horizon_mins"], source_cols, "series", "pred"
    )
    keys = [*BACKTEST, "series"]
    scores = _score_by_horizon(
        to_delivery_schema(unblended.unionByName(blended), keys), inputs, keys
    )
    return scores.filter(col("n") > 0)


def replay_latest_forecasts(
    spark: SparkSession,
    input_dir: str,
    *,
    lead_hours: Sequence[int] = timing.LEAD_HOURS,
) -> DataFrame:
    """Return each delivery's point-in-time forecasts at fixed lead times before every period.

    For each of ``lead_hours``, selects the latest forecast made at least that long before the period
    ends. There is no staleness limit, so a missing run falls back to an earlier one. Duplicate rows
    are averaged. The observed generation is joined to each forecast.
    """
    inputs = Inputs(spark, input_dir)
    latest = timing.latest_forecasts(inputs.table("deliveries"), SERIES, lead_hours)
    observed = inputs.national_actuals().select(
        END, col("generation_mw").alias("observed_mw")
    )
    return latest.join(observed, END, "left").select(*latest.columns, "observed_mw")


def store_scoring_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write bucketed regional forecasts and readings so scoring jobs can join them without a shuffle.

    Reruns and revisions are deduplicated once, and both tables are bucketed by region and period into
    the same number of ``buckets`` (default: one per shuffle partition). Pass the output as the only
    input to ``regional_error_by_horizon`` or ``approx_error_quantiles``. Returns, per model and
    region, the number of forecasts stored and the number with an observed value.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    buckets = buckets or shuffle_partitions(spark)
    target = add_minutes("init_time", "horizon_mins")
    cells = central_cells(inputs.cube()).withColumn("target", target)
    readings = inputs.table("region_readings")
    tables = [
        (cells, SCORING_FORECASTS, "target", partial(settle_cells, partitioned=True)),
        (
            readings,
            SCORING_READINGS,
            "datetime_gmt",
            partial(latest_readings, partitioned=True),
        ),
    ]
    writes = [
        partial(
            write_bucketed,
            df,
            outputs.path(name),
            [*REGION, time_col],
            buckets,
            deduplicate,
        )
        for df, name, time_col, deduplicate in tables
    ]
    run_concurrently(spark, *writes)

    stored = Inputs(spark, outputs.folder)
    observed = stored.regional_actuals().withColumnRenamed(END, "target")
    joined = stored.regional_forecasts().join(observed, [*REGION, "target"], "left")
    return joined.groupBy("model", *REGION).agg(
        count("*").alias("forecasts"),
        count("generation_mw").alias("observed_forecasts"),
        F.min("target").alias("first_target"),
        F.max("target").alias("last_target"),
    )


def regional_error_by_horizon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each region's raw forecasts by horizon, in MW and as a percentage of its capacity.

    Backtests are pooled. ``nmae_pct`` makes small and large regions comparable.
    """
    errors = Inputs(spark, input_dir).regional_errors()
    group_cols = ["model", "gsp_id", "horizon_mins"]
    return scoring.aggregate_errors(errors, group_cols, scoring.normalised_mae())


def approx_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of the daylight error for each model and region.

    The median, 90th and 99th percentiles of the absolute error are estimated from sketches with
    a rank error of at most 0.1 percent.
    """
    return scoring.error_quantiles(
        Inputs(spark, input_dir).regional_errors(), ["model", "gsp_id"]
    )
