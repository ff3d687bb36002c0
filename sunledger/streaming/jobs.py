"""Streaming jobs that process all available input, then stop and return the current table.

Rerun a job with the same ``output_dir`` to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sunledger.operators import cube as cube_ops
from sunledger.operators import scoring
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.joins import join_summaries, stack
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import SERIES
from sunledger.streaming import live_tables
from sunledger.streaming.feeds import (
    process_stream,
    process_stream_with_batch_id,
    open_feed,
    open_run_feed,
)

BATCHES = 3


def stream_run_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Decode each incoming run file into the cube once, quarantining corrupt files.

    The output matches that of ``compile_run_files`` on the same files and can feed the same
    downstream jobs. Returns cumulative counts of compiled and quarantined files, with cell totals,
    per backtest and model.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    feed, empty_files = open_run_feed(spark, input_dir, outputs.path("feeds"), batches)
    sink = live_tables.LiveRunFiles(spark, outputs.folder)
    sink.set_aside_empty(empty_files)
    process_stream_with_batch_id(feed, outputs.path("checkpoint"), sink.absorb)

    file_totals = cube_ops.cell_totals(sink.read(), [*SERIES, "file_id"])
    sum_exprs = [
        F.sum(name).alias(name) for name in ("cells", "missing_cells", "hindcast_sum")
    ]
    summary = join_summaries(
        file_totals.groupBy(*SERIES).agg(count("*").alias("files"), *sum_exprs),
        sink.quarantined().groupBy(*SERIES).agg(count("*").alias("quarantined_files")),
        keys=SERIES,
    )
    return summary.fillna(0, ["files", "cells", "missing_cells", "quarantined_files"])


def stream_runs_to_cube(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge incoming runs into the cube and return a summary per model and region.

    Each cell takes its value from the earliest file that has one, regardless of arrival order.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    feed = open_feed(spark, input_dir, "run_cells", outputs.path("feeds"), batches)
    sink = live_tables.LiveCube(spark, outputs.path("live_cube"))
    process_stream(
        cube_ops.derive_horizon_mins(feed), outputs.path("checkpoint"), sink.absorb
    )
    keys = [*SERIES, "gsp_id"]
    return cube_ops.summarise_cube(sink.read(), keys).select(
        *keys, "inits", "last_init", "cells", "missing_cells", "hindcast_sum"
    )


def stream_blend_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
    weights: Weights = HANDOVER_WEIGHTS,
) -> DataFrame:
    """Incrementally blend intraday and day-ahead runs, regardless of arrival order.

    A row appears once its day-ahead forecast is available and is updated if the intraday forecast
    arrives later. No init time window or zero-horizon fill is applied.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    feed = open_feed(
        spark, input_dir, "model_forecasts", outputs.path("feeds"), batches
    )
    sink = live_tables.LiveBlend(spark, outputs.path("blended"), weights)
    process_stream(feed, outputs.path("checkpoint"), sink.absorb)
    return sink.read()


def stream_reading_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the latest reading per region and period, handling late data and revisions.

    A newer revision overwrites all measures, even with nulls. Stale revisions are ignored.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    feed = open_feed(
        spark, input_dir, "region_readings", outputs.path("feeds"), batches
    )
    sink = live_tables.LiveReadings(spark, outputs.path("readings"))
    process_stream(feed, outputs.path("checkpoint"), sink.absorb)
    return sink.read()


def stream_error_by_horizon(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Publish running error by horizon after every batch, so a bad backtest can be stopped early.

    Running totals are kept in Spark's state store, with one row per series and horizon.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    feed = open_feed(spark, input_dir, "deliveries", outputs.path("feeds"), batches)
    joined = scoring.join_actuals(feed, Inputs(spark, input_dir).national_actuals())
    totals = scoring.error_by_horizon(
        scoring.known_errors(scoring.forecast_errors(joined)), SERIES
    )
    sink = live_tables.LiveScores(spark, outputs.path("scores"))
    process_stream(
        totals, outputs.path("checkpoint"), sink.absorb, output_mode="update"
    )
    return sink.read()


def stream_init_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Track missing runs, closing or splitting gaps as late runs arrive.

    A run is considered present once any of its rows has arrived. A gap is a pair of consecutive
    init times more than 30 minutes apart.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    excluded_cols = [
        "file_id",
        "target_datetime_utc",
        "gsp_id",
        "output_label",
        "hindcast",
    ]
    feed = open_feed(
        spark, input_dir, "run_cells", outputs.path("feeds"), batches, excluded_cols
    )
    init_times = cube_ops.canonical_init_column(feed)
    sink = live_tables.LiveGaps(spark, outputs.path("gaps"))
    process_stream(init_times, outputs.path("checkpoint"), sink.absorb)
    return sink.read()


def stream_regional_daily_error(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute daily errors by joining incoming regional forecasts and readings.

    Either side may arrive first, and a revised reading updates the scores that depend on it.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    runs = open_feed(spark, input_dir, "run_cells", outputs.path("feeds"), batches)
    excluded_cols = ["capacity_mwp", "installedcapacity_mwp"]
    actuals = open_feed(
        spark,
        input_dir,
        "region_readings",
        outputs.path("feeds"),
        batches,
        excluded_cols,
    )
    forecasts = (
        cube_ops.select_region_quantiles(runs, gsp_ids=None, quantiles=["pred"])
        .filter(col("hindcast").isNotNull())
        .transform(cube_ops.canonical_init_column)
        .withColumnRenamed("target_datetime_utc", "datetime_gmt")
        .drop("output_label")
    )
    combined = stack(forecasts, actuals)
    sink = live_tables.LiveDailyErrors(spark, outputs.path("daily_errors"))
    process_stream(combined, outputs.path("checkpoint"), sink.absorb)
    return sink.read()
