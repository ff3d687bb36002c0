"""End-to-end release pipeline, from raw runs to a published delivery, in resumable stages."""

import json
import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from sunledger.files import Location
from sunledger.functions.times import TimestampLike, as_utc
from sunledger.operators import combine, quality, scoring
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.joins import join_summary, join_summaries
from sunledger.plans.blend_steps import WINDOW_END, WINDOW_START, Blender
from sunledger.plans.delivering import national_delivery
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, CREATED, INPUT_TABLES, SERIES
from sunledger.sources.publishing import publish_versioned
from sunledger.sources.tables import empty_table
from sunledger.sources.versions import resolve_released_versions, version_sort_key
from sunledger.workspace import checkpoint_summary

log = logging.getLogger(__name__)


class _StageRunner:
    """Runs named stages under one output folder, skipping those that have already completed."""

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, settings: dict
    ) -> None:
        self._spark = spark
        self._input_dir = input_dir
        self._root = Location(spark, folder)
        settings_file = self._root / "settings.json"
        settings_json = json.dumps(settings, sort_keys=True)
        if not settings_file.exists():
            settings_file.write_text(settings_json)
        elif (saved_json := settings_file.read_text()) != settings_json:
            raise ValueError(
                f"{folder} holds a release that was begun with {saved_json}"
            )

    def run(self, name: str, build: Callable[[Outputs], DataFrame]) -> DataFrame:
        """Return a stage's saved result, building it first if no previous attempt completed it."""
        stage_dir = self._root / name
        if stage_dir.exists():
            log.info("%s is finished already", name)
        else:
            log.info("starting %s", name)
            with stage_dir.staged() as temp_dir:
                outputs = Outputs(self._spark, self._input_dir, temp_dir.uri)
                outputs.table("result", build(outputs))
        return self._spark.read.parquet(f"{stage_dir.uri}/result.parquet")


def _latest_model() -> Column:
    return max_by("model", struct(version_sort_key(), "model")).alias("model")


def _series_to_extend(
    new: DataFrame, earlier: DataFrame, releases: DataFrame, model: str | None
) -> DataFrame:
    """Return each backtest's ``new_rows`` count, target model and the reason for choosing it."""
    default_model = releases.agg(_latest_model()).first().model
    if default_model is None:
        raise ValueError(f"model_releases does not list {model or 'any model'}")
    delivered = earlier.select(*SERIES).distinct().join(releases, "model")
    fallback_reason = when(col("model").isNull(), "newest release").otherwise(
        "newest delivered"
    )
    return (
        new.groupBy(*BACKTEST)
        .agg(count("*").alias("new_rows"))
        .join(delivered.groupBy(*BACKTEST).agg(_latest_model()), list(BACKTEST), "left")
        .withColumn("model_choice", fallback_reason if model is None else lit("given"))
        .fillna({"model": default_model})
    )


def _filter_undelivered(
    new: DataFrame, earlier: DataFrame, outputs: Outputs
) -> DataFrame:
    delivered_inits = earlier.select(
        *SERIES, CREATED, lit(True).alias("taken")
    ).distinct()
    new = join_summary(new, delivered_inits, [*SERIES, CREATED], "left")
    outputs.findings(
        "runs_delivered_before", combine.distinct_inits(new.filter("taken"), SERIES)
    )
    return new.filter(col("taken").isNull()).drop("taken")


def _check_gaps(delivery: DataFrame, outputs: Outputs) -> DataFrame:
    gaps = checkpoint_summary(
        quality.find_gaps(combine.distinct_inits(delivery, SERIES), SERIES)
    )
    outputs.reports(gaps=gaps, gap_histogram=quality.gap_histogram(gaps, SERIES))
    return gaps


def _score(delivery: DataFrame, inputs: Inputs, outputs: Outputs) -> DataFrame:
    errors = scoring.forecast_errors(
        scoring.join_actuals(delivery, inputs.national_actuals())
    )
    scores = checkpoint_summary(scoring.error_by_horizon(errors, SERIES))
    outputs.reports(
        error_by_horizon=scores, error_by_band=scoring.error_by_band(scores, SERIES)
    )
    return scores


def _publish(delivery: DataFrame, inputs: Inputs, outputs: Outputs) -> DataFrame:
    extended_series = delivery.filter(col("batch_no") == 2).select(*SERIES).distinct()
    changed_df = join_summary(delivery, extended_series, SERIES, "left_semi")
    return publish_versioned(
        changed_df, inputs.table("model_releases"), outputs.path("published")
    )[0]


def _summarise_release(
    series: DataFrame,
    published: DataFrame,
    delivery: DataFrame,
    gaps: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    row_counts = delivery.groupBy(*SERIES).agg(
        count_if(col("batch_no") == 1).alias("earlier_rows"),
        count_if(col("batch_no") == 2).alias("added_rows"),
    )
    gap_counts = (
        quality.missing_runs(gaps)
        .groupBy(*SERIES)
        .agg(count("*").alias("gaps"), F.sum("missing_runs").alias("missing_runs"))
    )
    overall_scores = scores.groupBy(*SERIES).agg(*scoring.pooled_scores())
    summary = join_summaries(
        series, published, row_counts, gap_counts, overall_scores, keys=SERIES
    )
    skipped_count = col("new_rows") - col("added_rows")
    status = (
        when(col("added_rows") == 0, "nothing new")
        .when(skipped_count > 0, "published in part")
        .otherwise("published")
    )
    summary = summary.withColumns(
        {"left_out_rows": skipped_count, "status": status}
    ).drop("new_rows")
    return summary.fillna(0, ["gaps", "missing_runs", "n"])


def release_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    refuse_overlap: bool = False,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Blend raw runs, append them to the existing delivery, then check, score and publish it.

    Each backtest with new runs extends or creates its delivery of ``model``. Pass a previous
    release's output as input to extend it. The CLI requires ``model``; if a Python call omits it,
    it defaults to the latest release the backtest has delivered, then to the latest overall, and
    each inferred model is reported. Delivered data is immutable, so new runs whose init time was
    already delivered are reported and skipped, or fail the release if ``refuse_overlap`` is set. If
    no new runs remain, nothing is published. If a model has several published versions, the one in
    ``model_releases`` is extended.

    Each stage is checkpointed on completion. Rerunning the job with the same output and options
    resumes from the first incomplete stage. Returns one summary row per backtest.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    settings = {
        "input": str(input_dir),
        "model": model,
        "refuse_overlap": refuse_overlap,
        "window": [as_utc(start).isoformat(), as_utc(end).isoformat()],
        "weights": sorted(weights.items()),
        "max_gap_mins": max_gap_mins,
    }
    runner = _StageRunner(spark, input_dir, outputs.folder, settings)

    def blend_runs(stage_outputs: Outputs) -> DataFrame:
        blender = Blender(
            stage_outputs, weights, needs_value=True, max_gap_mins=max_gap_mins
        )
        return national_delivery(inputs, blender, start, end)

    def load_releases() -> DataFrame:
        releases = inputs.table("model_releases")
        return releases if model is None else releases.filter(col("model") == model)

    @cache
    def load_deliveries() -> DataFrame:
        if inputs.has("deliveries"):
            return resolve_released_versions(
                inputs.table("deliveries"), load_releases()
            )
        return empty_table(spark, INPUT_TABLES["deliveries"])

    def choose_models(stage_outputs: Outputs) -> DataFrame:
        choices = checkpoint_summary(
            _series_to_extend(new_runs, load_deliveries(), load_releases(), model)
        )
        stage_outputs.findings(
            "guessed_models", choices.filter(col("model_choice") != "given")
        )
        return choices

    def extend_delivery(stage_outputs: Outputs) -> DataFrame:
        series_keys = checkpoint_summary(series.select(*SERIES))
        existing = join_summary(load_deliveries(), series_keys, SERIES, "left_semi")
        incoming = join_summary(new_runs, series_keys, BACKTEST)
        if refuse_overlap:
            return combine.concat_disjoint(existing, incoming, SERIES)
        return combine.concat_runs(
            existing, _filter_undelivered(incoming, existing, stage_outputs)
        )

    new_runs = runner.run("1_blend", blend_runs)
    series = runner.run("2_choose_models", choose_models)
    delivery = runner.run("3_extend", extend_delivery)
    gaps = runner.run(
        "4_check_gaps", lambda stage_outputs: _check_gaps(delivery, stage_outputs)
    )
    scores = runner.run(
        "5_score", lambda stage_outputs: _score(delivery, inputs, stage_outputs)
    )
    published = runner.run("6_publish", lambda _: _publish(delivery, inputs, outputs))
    return _summarise_release(series, published, delivery, gaps, scores)
