"""Jobs that compile raw model output into cubes and validate it."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, rank

from sunledger.operators import cube as cube_ops
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import SERIES
from sunledger.session import run_concurrently
from sunledger.sources.cube_loads import IncrementalCube
from sunledger.sources.cubes import read_cube, write_cube
from sunledger.sources.run_files import ingest_run_files

log = logging.getLogger(__name__)


def compile_run_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode per-run array files and write them to a single cube.

    Returns the cells read back from storage. Corrupt files are quarantined in full with a reason
    and do not fail the job. Reruns and duplicates are kept, each with its own ``file_id``.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    cells, corrupt_files = ingest_run_files(Inputs(spark, input_dir).table("run_files"))
    path = outputs.path("cube")
    run_concurrently(
        spark,
        lambda: outputs.quarantine(corrupt_files),
        lambda: write_cube(cells, path),
    )
    return read_cube(spark, path).drop("year_month")


def store_forecast_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write decoded runs to a cube indexed by horizon and return a summary per month.

    All rows are written, including reruns and duplicates. Totals are computed from the stored cube,
    so they can be reconciled with the input to check for data loss.
    """
    path = Outputs(spark, input_dir, output_dir).path("cube")
    write_cube(Inputs(spark, input_dir).cube(), path)
    monthly_summary = cube_ops.summarise_cube(
        read_cube(spark, path), [*SERIES, "year_month"]
    )
    return monthly_summary.drop("last_init")


def resume_cube_compile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sittings: int = 2
) -> DataFrame:
    """Load each run file into a cube exactly once, in ``sittings`` resumable batches.

    Each batch reloads the persisted state, commits its share of the pending files and stops. The
    load completes when no files are pending. It resumes the same way after a crash or when the job
    is rerun on the same output. Returns the cell totals for each stored file.
    """
    path = Outputs(spark, input_dir, output_dir).path("loads")
    cube = Inputs(spark, input_dir).cube()
    pending_files = IncrementalCube(spark, path).new_files(cube)
    for remaining_batches in [*range(sittings, 0, -1), 1]:
        if not IncrementalCube(spark, path).load(
            cube, pending_files, instalments=remaining_batches, stop_after=1
        ):
            log.info("every file is stored")
            break
        log.info("stored an instalment and stopped")
    return cube_ops.cell_totals(
        IncrementalCube(spark, path).read(), cube_ops.RUN_FILE_KEYS
    )


def upsert_rerun_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each run's original file, then upsert reruns, each replacing the entire run.

    All cells of a replaced file are dropped, even those missing from the rerun. Returns the latest
    file per run, the number of files it replaced and its cell totals.
    """
    target_cube = IncrementalCube(
        spark, Outputs(spark, input_dir, output_dir).path("loads")
    )
    source_cube = Inputs(spark, input_dir).cube()
    run_keys = [*SERIES, "init_time"]
    pending_files = target_cube.new_files(source_cube)
    arrival_window = Window.partitionBy(*run_keys).orderBy("file_id")
    ranked_files = pending_files.withColumn("file_no", rank().over(arrival_window))
    target_cube.merge(source_cube, ranked_files.filter(col("file_no") == 1))
    target_cube.merge(source_cube, pending_files)
    totals = cube_ops.cell_totals(target_cube.read_latest(), cube_ops.RUN_FILE_KEYS)
    return target_cube.latest_files().join(totals, [*run_keys, "file_id"])


def flatten_cube_slabs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten legacy array-valued cubes to one row per cell, quarantining malformed slabs.

    A slab is malformed if it has no init time, its label is not valid UTF-8, or its two arrays are
    null, empty or of unequal length. Duplicate slabs are kept.
    """
    valid_slabs, malformed_slabs = cube_ops.split_valid_slabs(
        Inputs(spark, input_dir).table("cube_slabs")
    )
    Outputs(spark, input_dir, output_dir).quarantine(malformed_slabs)
    return cube_ops.flatten_cube(valid_slabs).select(
        "slab_id",
        "position_no",
        "backtest_id",
        "init_time",
        "gsp_id",
        "output_label",
        "horizon_mins",
        "hindcast",
    )


def pivot_region_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the cells of all regions into forecast rows with ``pred``, ``p10`` and ``p90``.

    Each value comes from the earliest file that has one. Rows with no values are dropped.
    """
    cells = cube_ops.select_region_quantiles(
        Inputs(spark, input_dir).cube(), gsp_ids=None
    )
    return cube_ops.cube_to_forecasts(cells, [*SERIES, "gsp_id"])


def run_file_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find run files that are truncated, duplicated or contain missing values.

    Returns one row per file. A file is complete if it has a value for each of its regions and
    labels at every horizon that its model has anywhere in the backtest.
    """
    return cube_ops.file_completeness(Inputs(spark, input_dir).cube())


def approx_cube_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct runs, target times and cells per region.

    Needs one scan and minimal shuffling, so it suits initial profiling of a large load. The row
    count is exact and the estimates are accurate to within a few percent.
    """
    return cube_ops.estimate_coverage(Inputs(spark, input_dir).table("run_cells"))


def forecast_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much the forecast for a period changes between runs, per model and region.

    A revision is the central forecast minus the previous run's for the same target. A reversal is a
    revision in the opposite direction to the last; frequent reversals indicate an unstable model.
    """
    central = cube_ops.central_forecasts(Inputs(spark, input_dir).cube())
    return cube_ops.revision_summary(central, [*SERIES, "gsp_id"])
