"""Jobs that import and export forecasts in the CSV exchange formats."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.operators import cube as cube_ops
from sunledger.operators import text_tables, wide
from sunledger.operators.combine import concat_runs
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, NATIONAL_GSP_ID, SERIES
from sunledger.sources.text_files import read_wide_lines, write_lines, write_wide_csv
from sunledger.workspace import materialise


def _write_and_read_back(
    text: wide.WideText, path: str, keys: Sequence[str]
) -> DataFrame:
    write_wide_csv(text, path, keys)
    lines = read_wide_lines(
        text.runs.sparkSession, path, text.runs.select(*keys).schema
    )
    return wide.melt_wide(lines, keys).withColumnRenamed("value", "value_mw")


def export_national_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gsp_id: int = NATIONAL_GSP_ID,
) -> DataFrame:
    """Write each model's national quantiles as wide CSV, one line per run.

    All-null runs and columns are omitted from each file. Returns the data read back from the files,
    one row per cell, including empty cells.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    cells = cube_ops.select_region_quantiles(Inputs(spark, input_dir).cube(), [gsp_id])
    forecasts = materialise(cube_ops.cube_to_forecasts(cells, SERIES))
    text = wide.pivot_to_wide(forecasts, SERIES, keep_empty=False)
    exported = _write_and_read_back(text, outputs.path("wide"), SERIES)
    return exported.select(*SERIES, "init_time", "column_no", "header", "value_mw")


def export_point_wide_strict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the national central forecast from legacy cubes as wide CSV, one file per backtest.

    These cubes have no tie-breaker, so a backtest with duplicate cells is rejected and reported
    while the others are still exported. Returns the data read back from the files, one row per cell.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    valid_slabs, _ = cube_ops.split_valid_slabs(
        Inputs(spark, input_dir).table("cube_slabs")
    )
    cells = cube_ops.flatten_cube(
        cube_ops.select_region_quantiles(valid_slabs, quantiles=["pred"])
    )
    forecasts = cells.filter(col("horizon_mins").isNotNull()).withColumnRenamed(
        "hindcast", "pred"
    )
    text, duplicates = wide.pivot_to_wide_strict(forecasts, BACKTEST)
    outputs.findings("backtests_refused_for_repeated_cells", duplicates, logging.ERROR)
    exported = _write_and_read_back(text, outputs.path("wide"), BACKTEST)
    return exported.select(*BACKTEST, "init_time", "header", "value_mw")


def strip_quantile_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite wide files without their p10 and p90 columns, leaving all other text unchanged."""
    stripped = wide.strip_wide_quantiles(
        Inputs(spark, input_dir).table("wide_lines"), SERIES
    )
    write_lines(stripped, Outputs(spark, input_dir, output_dir).path("wide"), SERIES)
    return stripped


def melt_wide_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide files to one row per cell, with parsed and normalised headers.

    Lines with unparseable init times are quarantined.
    """
    lines = Inputs(spark, input_dir).table("wide_lines")
    Outputs(spark, input_dir, output_dir).quarantine(wide.unreadable_init_lines(lines))
    return wide.melt_wide(lines, SERIES).select(
        *SERIES,
        "line_no",
        "column_no",
        "init_time",
        col("normal_header").alias("header"),
        "quantile_name",
        "horizon_mins",
        col("value").alias("cell_value"),
    )


def load_model_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivery CSV files with differing schemas and timestamp formats into one typed table.

    Unparseable fields become null and are counted per file in a report. The table is
    stored as ``deliveries`` so that downstream jobs do not need to parse the files again.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    lines = Inputs(spark, input_dir).table("delivery_lines")
    parsed = outputs.table(
        "deliveries", concat_runs(text_tables.parse_model_set(lines, BACKTEST))
    )
    parse_error_counts = text_tables.unreadable_field_counts(
        parsed, [*BACKTEST, "file_name"]
    )
    outputs.reports(unreadable_fields=parse_error_counts)
    return parsed.drop("file_name", "unreadable_fields", "batch_no")
