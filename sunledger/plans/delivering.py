"""Jobs that produce, extend and publish deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger.functions.times import TimestampLike
from sunledger.operators import combine, delivery, lineage, wide
from sunledger.operators.blend import (
    HANDOVER_WEIGHTS,
    Weights,
    pair_cube_models,
    pair_models,
)
from sunledger.operators.cube import select_region_quantiles
from sunledger.operators.forecasts import init_within
from sunledger.operators.joins import broadcast_if_small, join_summary
from sunledger.operators.observations import normalise_actuals
from sunledger.plans.blend_steps import WINDOW_END, WINDOW_START, Blender
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import (
    BACKTEST,
    CREATED,
    DAY_AHEAD,
    DELIVERY_ORDER,
    HOURLY,
    INTRADAY,
    REGION,
    SERIES,
)
from sunledger.session import run_concurrently
from sunledger.sources.growing_delivery import IncrementalDelivery
from sunledger.sources.publishing import ROWS_PER_PART, publish_versioned
from sunledger.workspace import checkpoint_summary, checkpoint_with_size


def pair_national_forecasts(cube: DataFrame) -> DataFrame:
    """Pair the national quantiles of a cube's day-ahead and intraday runs."""
    return pair_cube_models(
        select_region_quantiles(cube), DAY_AHEAD, INTRADAY, BACKTEST
    )


def national_delivery(
    inputs: Inputs, blender: Blender, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Build the blended national delivery from raw runs with init times in ``[start, end)``."""
    window_runs = pair_national_forecasts(inputs.cube(start, end))
    all_runs = pair_national_forecasts(inputs.cube())
    blended, actuals = run_concurrently(
        window_runs.sparkSession,
        lambda: blender.within(window_runs, start, end, all_runs),
        inputs.national_actuals,
    )
    return delivery.format_delivery(blended, actuals, BACKTEST)


def _actuals_at_inits(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return regional actuals for periods ending at a run's init time, without shuffling other readings."""
    inits = runs.select(*REGION, col("init_time").alias("datetime_gmt")).distinct()
    actuals = checkpoint_summary(
        normalise_actuals(
            join_summary(readings, inits, inits.columns, "left_semi"), REGION
        )
    )
    return broadcast_if_small(actuals, actuals.count())


def backtest_to_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Build the blended national delivery from raw intraday and day-ahead runs.

    Selects the national quantiles of runs with init times in ``[start, end)``, reports each model's
    missing data, blends the models, backfills horizon 0 and adds the capacity at the init time. Rows
    with no capacity or only null values are dropped. Each backtest is written as gzip CSV.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    blender = Blender(outputs, weights, needs_value=True, max_gap_mins=max_gap_mins)
    formatted = national_delivery(inputs, blender, start, end)
    return outputs.export("delivery", formatted, BACKTEST, DELIVERY_ORDER, "gzip")


def regional_backtest_to_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Build the blended delivery for all regions, using each region's own capacity.

    The result is written as a table. Runs dropped for missing capacity are listed in a report.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    readings = inputs.table("region_readings")
    keys = [*BACKTEST, *REGION]
    blender = Blender(
        outputs, weights, keys, needs_value=True, max_gap_mins=max_gap_mins
    )
    cubes = inputs.cube(start, end), inputs.cube()
    window_runs, all_runs = (
        pair_cube_models(cube, DAY_AHEAD, INTRADAY, keys) for cube in cubes
    )
    aligned, schedule = blender.align(window_runs, init_within(start, end), all_runs)

    runs = checkpoint_summary(aligned.select(*keys, "init_time").distinct())
    actuals = _actuals_at_inits(readings, runs)
    outputs.findings(
        "runs_without_capacity", delivery.runs_without_capacity(runs, actuals, keys)
    )
    formatted = delivery.format_delivery(
        blender.blend(aligned, schedule), actuals, keys
    )
    return outputs.table("delivery", formatted)


def blend_wide_to_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: TimestampLike = WINDOW_START,
    end: TimestampLike = WINDOW_END,
    weights: Weights = HANDOVER_WEIGHTS,
    max_gap_mins: int | None = None,
) -> DataFrame:
    """Build the blended national delivery from the two models' wide files instead of raw runs.

    Follows the rules of ``backtest_to_delivery``, with precedence by line order instead of file
    order: each cell takes its first non-null value, and all-null day-ahead runs are ignored.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    lines = inputs.table("wide_lines").filter(col("model").isin(DAY_AHEAD, INTRADAY))
    outputs.quarantine(wide.unreadable_init_lines(lines))
    forecasts = wide.wide_to_forecasts(lines, SERIES).withColumn("run_id", lit(0))
    paired = pair_models(forecasts, DAY_AHEAD, INTRADAY, BACKTEST)
    blender = Blender(outputs, weights, needs_value=True, max_gap_mins=max_gap_mins)
    blended = blender.within(paired, start, end)
    formatted = delivery.format_delivery(blended, inputs.national_actuals(), BACKTEST)
    return outputs.export("delivery", formatted, BACKTEST, DELIVERY_ORDER, "gzip")


def format_wide_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert wide MW files to deliveries with period bounds, quantile columns and capacity.

    Duplicate cells keep the first non-null value. Lines with unparseable init times are quarantined.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    lines = inputs.table("wide_lines").filter(col("model") != HOURLY)
    _, forecasts, actuals = run_concurrently(
        spark,
        lambda: outputs.quarantine(wide.unreadable_init_lines(lines)),
        lambda: wide.wide_to_forecasts(lines, SERIES),
        inputs.national_actuals,
    )
    formatted = delivery.format_delivery(forecasts, actuals, SERIES)
    return outputs.export("delivery", formatted, SERIES, DELIVERY_ORDER, "gzip")


def format_point_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format wide files as the legacy point forecast delivery, converting the hourly model to MW.

    Emits one row per cell, preserving nulls and duplicates from the source files.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    cells = wide.melt_wide(inputs.table("wide_lines"), SERIES, ["pred"])
    formatted = delivery.format_point(
        cells.withColumnRenamed("value", "pred"),
        inputs.national_actuals(),
        SERIES,
        normalised=col("model") == HOURLY,
    )
    return outputs.export("delivery", formatted, SERIES, DELIVERY_ORDER, "gzip")


def format_quantile_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format wide files as the legacy quantile delivery, which has no capacity column.

    The hourly model is converted to MW, and its target time is the start of the period.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    is_hourly = col("model") == HOURLY
    formatted = delivery.format_probabilistic(
        wide.wide_to_forecasts(inputs.table("wide_lines"), SERIES),
        inputs.national_actuals(),
        SERIES,
        normalised=is_hourly,
        target_is_start=is_hourly,
    )
    return outputs.export("delivery", formatted, SERIES, DELIVERY_ORDER, "gzip")


def _already_appended_batches(
    candidates: DataFrame, batches: DataFrame, store: IncrementalDelivery
) -> DataFrame:
    """Return the candidate duplicate batches whose series has no changed values."""
    candidates = checkpoint_with_size(candidates)
    if candidates.isEmpty():
        return candidates
    run_keys = [*SERIES, CREATED]
    incoming = join_summary(batches, candidates, candidates.columns, "left_semi")
    stored = join_summary(
        store.read(), candidates.select(*SERIES).distinct(), SERIES, "left_semi"
    )
    checksums = (
        lineage.row_checksums(incoming, run_keys)
        .union(lineage.row_checksums(stored, run_keys))
        .distinct()
    )
    changed = checksums.groupBy(*run_keys, "row_count").count().filter(col("count") > 1)
    return checkpoint_with_size(candidates.join(changed, list(SERIES), "left_anti"))


def _find_new_batches(
    batches: DataFrame,
    incoming_runs: DataFrame,
    store: IncrementalDelivery,
    outputs: Outputs,
) -> tuple[DataFrame, DataFrame]:
    """Return the new batches, and their runs for series with no conflicting init times."""
    delivered = join_summary(
        store.runs(), incoming_runs.select(*SERIES).distinct(), SERIES, "left_semi"
    )
    duplicates = _already_appended_batches(
        combine.find_duplicate_batches(incoming_runs, delivered, SERIES), batches, store
    )
    new_runs = join_summary(incoming_runs, duplicates, duplicates.columns, "left_anti")
    run_keys = [*SERIES, CREATED]
    conflicts = checkpoint_summary(
        join_summary(delivered.select(*run_keys), new_runs, run_keys).withColumnRenamed(
            CREATED, "init_time"
        )
    )
    appendable = join_summary(
        new_runs, conflicts.select(*SERIES).distinct(), SERIES, "left_anti"
    )
    interleaved = combine.find_delivery_overlaps(appendable, delivered, SERIES)
    run_concurrently(
        incoming_runs.sparkSession,
        lambda: outputs.findings("batches_appended_before", duplicates),
        lambda: outputs.findings(
            "series_refused_for_delivered_inits", conflicts, logging.ERROR
        ),
        lambda: outputs.findings("series_whose_parts_overlap_in_time", interleaved),
    )
    return (
        join_summary(batches, duplicates, duplicates.columns, "left_anti"),
        appendable,
    )


def append_delivery_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    join_as: str | None = None,
) -> DataFrame:
    """Append new batches to each delivery, and return the rows read back from the written files.

    A series with the same init time in two batches would deliver a duplicate run, so it is rejected
    and reported with those init times. Other series are still processed. With ``join_as``, a backtest's
    deliveries are treated as batches of one model with that name, merging separately published versions.

    Rerun on the same output to append incrementally. Incoming batches are checked against a stored
    index of delivered init times, and only their rows are written. A previously appended batch is
    reported and skipped, unless its values have changed, in which case the series is rejected. A batch
    that backfills gaps also gets its own part files, and is reported as they overlap earlier parts in time.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    batches = Inputs(spark, input_dir).table("deliveries")
    if join_as is not None:
        batches = combine.merge_models(batches, join_as, BACKTEST)
    store = IncrementalDelivery(spark, outputs.folder)
    reports = outputs.for_new_reports()
    store.recover()
    incoming_runs = combine.count_batch_rows(batches, SERIES)
    if store.appends:
        batches, incoming_runs = _find_new_batches(
            batches, checkpoint_summary(incoming_runs), store, reports
        )
    accepted, overlaps = combine.split_disjoint(incoming_runs, SERIES)
    run_concurrently(
        spark,
        lambda: reports.findings(
            "series_refused_for_overlapping_inits", overlaps, logging.ERROR
        ),
        lambda: store.append(batches, accepted),
    )
    return store.read()


def publish_versioned_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every_batch: bool = False,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Publish each delivery under a name that encodes its version, models and date range.

    Returns the names with the rows read back for each. Series that cannot be named are reported.
    The job is idempotent: rerunning on the same output completes interrupted writes and restores
    missing or corrupt part files without creating duplicates. With ``every_batch``, a separate
    cumulative snapshot of the delivery is published for each batch.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    deliveries = inputs.table("deliveries")
    keys = SERIES
    if every_batch:
        deliveries = lineage.cumulative_batches(deliveries, SERIES)
        keys = (*SERIES, "batch_no")
    published, unnamed = publish_versioned(
        deliveries,
        inputs.table("model_releases"),
        outputs.path("published"),
        keys,
        rows_per_part,
    )
    outputs.next_attempt().findings("series_not_published", unnamed)
    return published
