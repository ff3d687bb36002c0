"""Jobs that validate trials, deliveries and publications against their inputs and other models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, explode, lit, when

from sunledger.functions.times import TimestampLike, instant
from sunledger.operators import combine, scoring, spot_checks, verification
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.cube import central_forecasts, select_region_quantiles
from sunledger.operators.joins import join_summary, join_summaries, stack
from sunledger.plans.blend_steps import WINDOW_END, WINDOW_START, Blender
from sunledger.plans.delivering import national_delivery, pair_national_forecasts
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, CREATED, END, NATIONAL_GSP_ID, SERIES
from sunledger.sources.published import read_published
from sunledger.sources.versions import (
    to_standalone_series,
    get_excluded_publications,
    trace_lineage,
)
from sunledger.workspace import materialise, checkpoint_summary, checkpoint_with_size


def verify_delivered_blend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    tolerance_mw: float = 0.001,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Reconcile a stored delivery against its raw source runs.

    The input must contain the runs, the national readings and the delivery. Set ``model`` if it
    contains several deliveries. The expected values are the output of ``backtest_to_delivery`` with
    the same options. Returns every expected or stored value with both inputs and a verdict:
    ``absent``, ``unexpected``, ``repeated``, ``ok`` or ``differs``. All but ``ok`` are reported.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    stored = inputs.table("deliveries")
    if model is not None:
        stored = stored.filter(col("model") == model)
    blender = Blender(outputs, weights, needs_value=True, max_gap_mins=max_gap_mins)
    expected = national_delivery(inputs, blender, start, end)
    paired = pair_national_forecasts(inputs.cube())
    checked = verification.check_delivery(
        stored, expected, paired, BACKTEST, tolerance_mw
    )
    verdicts = outputs.table("verdicts", checked)
    failures = verdicts.filter(col("verdict") != "ok")
    outputs.findings("faulty_values", failures)
    outputs.reports(fault_counts=failures.groupBy(*BACKTEST, "verdict").count())
    return verdicts


def compare_published_releases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score the published releases of each backtest on the runs common to all of them.

    The input must contain the published directories and the national readings. ``names`` maps short
    model names to file names. By default, every published file is read and its model is taken from
    its directory. Returns one row per file with the version and dates from its name, its run counts
    and its errors by horizon band, with horizons weighted equally. Errors by horizon are reported.

    Multiple versions of a model are scored separately, as ``<model>@<version>``. A file is excluded
    only if another file of the same model and version contains all of its rows. It is then reported
    with the superseding file. Incomplete files and any ``.csv`` with a matching ``.csv.gz`` are
    also reported.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    published = read_published(
        spark, inputs.published_folders(or_any=bool(names)), names
    )
    file_lineage = trace_lineage(published)
    files = to_standalone_series(file_lineage)
    series = checkpoint_with_size(files.select("publication", *SERIES))
    deliveries = join_summary(published.rows, series, ["publication"])

    # An empty file counts as a model with no runs, so its backtest has no common runs.
    series_runs = stack(join_summary(published.runs, series, ["publication"]), series)
    runs = checkpoint_summary(combine.distinct_model_runs(series_runs, BACKTEST))
    common_inits = combine.common_inits(runs, BACKTEST)
    common_deliveries = combine.restrict_common_inits(
        deliveries, common_inits, BACKTEST
    )
    errors = scoring.forecast_errors(
        scoring.join_actuals(common_deliveries, inputs.national_actuals())
    )
    by_horizon = checkpoint_summary(scoring.error_by_horizon(errors, SERIES))
    outputs.reports(
        error_by_horizon=by_horizon,
        files_left_out=get_excluded_publications(published, file_lineage),
    )

    score_columns = [
        when(col("band") == band, col(score)).alias(f"{score}_{band.replace('-', '_')}")
        for score in ("mae", "mbe")
        for band in scoring.HORIZON_BANDS
    ]
    by_band = scoring.error_by_band(by_horizon, SERIES).select(*SERIES, *score_columns)
    counts = combine.count_inits(runs, common_inits, BACKTEST).drop("models")
    file_metadata = files.select(*SERIES, "forecast_version", "start_date", "end_date")
    return file_metadata.join(
        join_summaries(counts, by_band, keys=SERIES), list(SERIES)
    )


def inspect_worst_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 5,
    inits: Sequence[TimestampLike] = (),
) -> DataFrame:
    """Return the worst run on each of a model's worst days, with other models' runs and actuals.

    For each of the ``days`` dates with the highest mean absolute error, selects the run that
    contributed the most error and returns all rows with that init time from every model in the
    backtest. If ``inits`` is set, returns the runs at those init times instead, once per backtest
    and with null ``model`` and ``target_date``. Init times with no matching run are reported.
    """
    inputs = Inputs(spark, input_dir)
    deliveries = inputs.table("deliveries")
    actuals = inputs.national_actuals()
    forecasts = deliveries.withColumnsRenamed({"model": "series", CREATED: "init_time"})
    if inits:
        init_times = list(map(instant, inits))
        forecasts = forecasts.filter(col("init_time").isin(*init_times)).withColumns(
            {"model": lit(None).cast("string"), "target_date": lit(None).cast("date")}
        )
        requested_inits = spark.range(1).select(
            explode(array(*init_times)).alias("init_time")
        )
        missing_inits = requested_inits.subtract(forecasts.select("init_time"))
        Outputs(spark, input_dir, output_dir).findings(
            "times_without_a_run", missing_inits
        )
    else:
        errors = scoring.forecast_errors(scoring.join_actuals(deliveries, actuals))
        forecasts = join_summary(
            forecasts,
            spot_checks.worst_runs(errors, SERIES, days),
            [*BACKTEST, "init_time"],
        )
    observed = actuals.select(END, col("generation_mw").alias("observed_mw"))
    error = (col("generation_mw") - col("observed_mw")).alias("error_mw")
    return forecasts.join(observed, END, "left").select(
        *SERIES,
        "target_date",
        "init_time",
        "series",
        END,
        "generation_mw",
        "observed_mw",
        error,
    )


def score_summed_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score a model's national forecast and the sum of its regional forecasts by horizon.

    Only regions with capacity at the init time are included, and their sum is scaled up to the
    national capacity. Both forecasts are scored on the same cases, against the national reading.
    """
    inputs = Inputs(spark, input_dir)
    readings = inputs.region_readings()
    reading_time = col("datetime_gmt")
    capacities = readings.select(
        "gsp_id", reading_time.alias("init_time"), "capacity_mwp"
    )
    national = readings.filter(col("gsp_id") == NATIONAL_GSP_ID)
    observed = national.select(reading_time.alias("target"), "generation_mw").dropna()
    valid_forecasts = central_forecasts(inputs.cube()).join(
        capacities.filter(col("capacity_mwp") > 0).hint("merge"),
        ["gsp_id", "init_time"],
    )
    cases = join_summary(
        materialise(verification.sum_regional_forecasts(valid_forecasts)),
        observed,
        ["target"],
    )
    scores = verification.comparison_scores(
        "generation_mw", national="national", summed="summed"
    )
    return cases.groupBy(*SERIES, "horizon_mins").agg(
        count("*").alias("n"),
        avg("coverage").alias("mean_coverage"),
        *scores.values(),
    )


def vet_trial_backtests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each trial's raw national runs against every delivered model, on the same cases.

    A trial is a (backtest, model) pair in the raw runs. An earlier model's forecast comes from the
    first backtest that delivered one for that init and target time. Reports both sides' errors by
    horizon band, and any trials that have no cases in common with an earlier model.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    cube = inputs.cube()
    pair_keys = [*SERIES, "earlier_model"]
    trials = materialise(central_forecasts(select_region_quantiles(cube)))
    # Trials are short, so the semi join drops most of the delivery history before any shuffle.
    inits = trials.select(col("init_time").alias(CREATED)).distinct()
    deliveries = join_summary(inputs.table("deliveries"), inits, [CREATED], "left_semi")
    observed = inputs.national_actuals().select(
        col(END).alias("target"), "generation_mw"
    )
    baselines = verification.earlier_forecasts(deliveries).join(
        observed.dropna(), "target"
    )

    scores = verification.comparison_scores(
        "generation_mw", trial="pred", earlier="earlier"
    )
    score_names = ["trial_mae", "earlier_mae", "trial_mbe", "earlier_mbe"]
    cases = join_summary(trials, baselines, ["init_time", "target"]).groupBy(
        *pair_keys, "horizon_mins"
    )
    by_horizon = checkpoint_summary(
        cases.agg(count("*").alias("n"), *[scores[name] for name in score_names])
    )
    outputs.reports(
        error_by_band=scoring.error_by_band(by_horizon, pair_keys, scores=score_names)
    )
    unmatched = (
        cube.select(*SERIES).distinct().join(by_horizon, list(SERIES), "left_anti")
    )
    outputs.findings("trials_without_a_shared_case", unmatched)
    return by_horizon
