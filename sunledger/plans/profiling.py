"""Jobs that profile observed generation, using only the latest revision of each reading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger.functions.numbers import capacity_utilisation
from sunledger.operators import grid_profile, series_profile
from sunledger.operators.joins import join_summaries, stack
from sunledger.operators.observations import latest_readings
from sunledger.plans.inputs import Inputs
from sunledger.plans.observing import build_region_grid
from sunledger.plans.outputs import Outputs
from sunledger.schemas import NATIONAL_GSP_ID, READING_MEASURES, REGION
from sunledger.session import run_concurrently
from sunledger.workspace import materialise, checkpoint_summary


def _readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).region_readings()


def _summarise_regions(readings: DataFrame) -> DataFrame:
    return grid_profile.region_summary(grid_profile.region_totals(readings))


def _require_rows(df: DataFrame, description: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"there are no {description} to report on")
    return df


def _grid_report(
    grid: DataFrame, include_national: bool, outputs: Outputs
) -> DataFrame:
    if not include_national:
        grid = grid.filter(col("gsp_id") != NATIONAL_GSP_ID)
    region_totals, time_totals = run_concurrently(
        grid.sparkSession,
        lambda: checkpoint_summary(grid_profile.region_totals(grid)),
        lambda: checkpoint_summary(grid_profile.total_by_time(grid)),
    )
    _require_rows(region_totals, "regional readings")
    overview, _ = run_concurrently(
        grid.sparkSession,
        lambda: checkpoint_summary(
            grid_profile.grid_overview(region_totals, time_totals)
        ),
        lambda: _report_top_regions(
            region_totals, time_totals, include_national, outputs
        ),
    )
    return overview


def _report_top_regions(
    region_totals: DataFrame,
    time_totals: DataFrame,
    include_national: bool,
    outputs: Outputs,
) -> None:
    summary = grid_profile.region_summary(region_totals)
    outputs.reports(
        top_regions=grid_profile.top_regions(summary),
        top_region_shares=grid_profile.top_n_contribution(summary, include_national),
        yearly_change=grid_profile.grid_yearly_profile(time_totals),
    )


def national_generation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the national series: coverage, growth, best and worst month, peak hour, daylight.

    Returns one row. Summary statistics and yearly energy are written as reports.
    """
    raw_df = _require_rows(
        Inputs(spark, input_dir).table("national_readings"), "national readings"
    )
    latest_df = latest_readings(raw_df, keys=()).withColumn(
        "gsp_id", lit(NATIONAL_GSP_ID)
    )
    readings = materialise(latest_df.drop("updated_gmt"))

    def write_reports() -> None:
        yearly = series_profile.yearly_energy(readings, REGION)
        Outputs(spark, input_dir, output_dir).reports(
            summary_statistics=series_profile.describe_series(readings, REGION),
            yearly_energy=series_profile.energy_changes(yearly, REGION),
        )

    def build_summary() -> DataFrame:
        extremes = series_profile.series_extremes(readings, REGION).drop(*REGION)
        metrics = join_summaries(series_profile.series_overview(readings), extremes)
        coverage_cols = ["first_start", "last_end", "periods", "annual_growth"]
        return checkpoint_summary(
            metrics.select(*coverage_cols, *extremes.columns, "daylight_hours")
        )

    return run_concurrently(spark, build_summary, write_reports)[0]


def regional_generation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    include_national: bool = True,
) -> DataFrame:
    """Profile all regions: coverage, levels, missing cells, active regions, peak hour and months.

    Returns one row. The top regions and yearly totals are written as reports. Region 0 is the
    national estimate, so with ``include_national`` the totals roughly double-count generation.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    return _grid_report(
        materialise(_readings(spark, input_dir)), include_national, outputs
    )


def filled_grid_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    include_national: bool = True,
) -> DataFrame:
    """Build and write the regional grid, then profile it as downstream consumers will see it.

    The metrics are the same as in ``regional_generation_report``. Comparing the two shows the
    effect of forward-filling readings and zero-filling unusable regions.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    grid = build_region_grid(spark, input_dir, outputs.folder)
    return _grid_report(grid, include_national, outputs)


def profile_stored_grid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a stored regional grid by region and month, without rebuilding it.

    The input is any folder with a ``grid.parquet``, such as the output of ``build_region_grid``; a
    missing or empty grid raises an error. Each region also gets a rollup row with ``year_month``
    set to ``all``. The grid overview, top regions and yearly totals are written as reports.
    """
    grid = Inputs(spark, input_dir).grid()
    outputs = Outputs(spark, input_dir, output_dir)
    monthly_totals, time_totals = run_concurrently(
        spark,
        lambda: checkpoint_summary(grid_profile.monthly_totals(grid)),
        lambda: checkpoint_summary(grid_profile.total_by_time(grid)),
    )
    region_totals = grid_profile.merge_monthly_totals(monthly_totals).drop("cells")
    run_concurrently(
        spark,
        lambda: _report_top_regions(region_totals, time_totals, True, outputs),
        lambda: outputs.reports(
            overview=grid_profile.grid_overview(region_totals, time_totals)
        ),
    )
    return grid_profile.region_monthly_stats(monthly_totals)


def reading_calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add calendar fields and capacity utilisation to every observed regional period.

    The fields come from the period's end, so a period that ends at midnight belongs to the new day.
    """
    return (
        series_profile.calendar_features(_readings(spark, input_dir))
        .withColumn("capacity_utilisation", capacity_utilisation())
        .drop(*READING_MEASURES)
    )


def describe_generation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics of each region's generation and utilisation."""
    readings = _readings(spark, input_dir).select(
        *REGION, "generation_mw", "capacity_mwp"
    )
    return series_profile.describe_series(materialise(readings), REGION)


def region_capacity_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each region's coverage, annual growth of installed capacity and daylight hours.

    Growth is measured from the first reading to the last, annualised over the difference in their
    calendar years. It is null if both fall in the same year.
    """
    return series_profile.series_overview(_readings(spark, input_dir), REGION)


def yearly_energy_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute yearly energy, utilisation and capacity with their changes, for both feeds.

    ``feed`` distinguishes the national series from the regional ones. Changes are relative to the
    previous year present in the series.
    """
    inputs = Inputs(spark, input_dir)
    keys = ["feed", *REGION]
    raw_df = stack(
        inputs.table("national_readings").withColumn("feed", lit("national")),
        inputs.table("region_readings").withColumn("feed", lit("regional")),
    )
    yearly = series_profile.yearly_energy(latest_readings(raw_df, keys), keys)
    return series_profile.energy_changes(yearly, keys)


def region_monthly_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each region's seasonal profile, flagging its best and worst month.

    Months are ranked by utilisation so that capacity growth does not favour later months.
    """
    return series_profile.monthly_profile(_readings(spark, input_dir), REGION)


def region_hourly_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each region's daily generation curve, flagging its peak hour."""
    return series_profile.hourly_profile(_readings(spark, input_dir), REGION)


def region_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each region's means, its capacity factor and whether it has any generation.

    The capacity factor is mean generation as a percentage of mean capacity, and 0 without capacity.
    """
    return _summarise_regions(_readings(spark, input_dir))


def top_regions(spark: SparkSession, input_dir: str, *, count: int = 10) -> DataFrame:
    """List the regions with the highest mean generation, with their capacity factors."""
    return grid_profile.top_regions(
        _summarise_regions(_readings(spark, input_dir)), count
    )


def top_region_shares(
    spark: SparkSession,
    input_dir: str,
    *,
    sizes: Sequence[int] = grid_profile.TOP_GROUPS,
) -> DataFrame:
    """Compute the top regions' share of generation, with and without the national estimate.

    Region 0 is about as large as all others combined, so it dominates the shares that include it.
    """
    summary = checkpoint_summary(_summarise_regions(_readings(spark, input_dir)))
    return stack(
        grid_profile.top_n_contribution(summary, include_national=True, sizes=sizes),
        grid_profile.top_n_contribution(summary, include_national=False, sizes=sizes),
    )


def total_generation_by_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum generation across regions for each timestamp.

    ``total_mw`` includes the national estimate and ``regional_mw`` does not. Missing readings are
    not filled; ``reporting_regions`` counts the regions that reported.
    """
    return grid_profile.total_by_time(_readings(spark, input_dir))


def grid_calendar_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean total generation by hour of day and by month of year.

    Always returns 36 rows; hours and months without data are zero-filled.
    """
    time_totals = checkpoint_summary(
        grid_profile.total_by_time(_readings(spark, input_dir))
    )
    return stack(
        grid_profile.grid_hourly_profile(time_totals).select(
            lit("hour").alias("grain"), "*"
        ),
        grid_profile.grid_monthly_profile(time_totals).select(
            lit("month").alias("grain"), "*"
        ),
    )


def grid_yearly_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean total generation per year and its year-over-year change."""
    return grid_profile.grid_yearly_profile(
        grid_profile.total_by_time(_readings(spark, input_dir))
    )
