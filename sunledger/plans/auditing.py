"""Pre-release data quality jobs. A series is one backtest and model, across all batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sunledger.functions.times import TimestampLike
from sunledger.operators import combine, quality, spot_checks, timing
from sunledger.operators.observations import normalise_actuals
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import DELIVERY_TIMES, END, PERIOD_MINS, SERIES, START
from sunledger.session import run_concurrently
from sunledger.workspace import checkpoint_summary


def _read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).table("deliveries")


def _find_delivery_gaps(deliveries: DataFrame, cadence_mins: int) -> DataFrame:
    return quality.find_gaps(
        combine.distinct_inits(deliveries, SERIES), SERIES, cadence_mins
    )


def _aggregate_deliveries(spark: SparkSession, input_dir: str, *by: str) -> DataFrame:
    return quality.aggregate_delivery(_read_deliveries(spark, input_dir), SERIES, by)


def _filled_daily_counts(aggregates: DataFrame) -> DataFrame:
    return quality.daily_counts_filled(
        quality.daily_mean_capacity(aggregates, SERIES), SERIES
    )


def delivery_consistency_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each series for row counts, coverage, missing values and unexpected horizons.

    Returns one summary row per series and writes the details as reports.
    """
    deliveries = _read_deliveries(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)

    def write_aggregate_reports() -> None:
        aggregates = checkpoint_summary(
            quality.aggregate_delivery(
                deliveries, SERIES, ["creation_date", "horizon_mins"]
            )
        )
        outputs.reports(
            rows_per_year=quality.rows_per_year(aggregates, SERIES),
            rows_and_capacity_per_day=_filled_daily_counts(aggregates),
            rows_per_horizon=quality.horizon_histogram(aggregates, SERIES),
            missing_per_column=quality.null_counts(aggregates, SERIES),
        )

    summary, _, _ = run_concurrently(
        spark,
        lambda: checkpoint_summary(quality.integrity_summary(deliveries, SERIES)),
        lambda: outputs.reports(
            unexpected_horizons=quality.unexpected_horizons(deliveries)
        ),
        write_aggregate_reports,
    )
    return summary


def find_init_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cadence_mins: int = PERIOD_MINS,
) -> DataFrame:
    """List gaps in each series' run cadence and report them by duration.

    Includes intervals shorter than the cadence, and each series' last init with no successor.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    gaps = checkpoint_summary(
        _find_delivery_gaps(_read_deliveries(spark, input_dir), cadence_mins)
    )
    outputs.reports(
        gaps=gaps.orderBy(*SERIES, "init_time"),
        gap_histogram=quality.gap_histogram(gaps, SERIES),
    )
    return gaps


def gap_histogram(
    spark: SparkSession, input_dir: str, *, cadence_mins: int = PERIOD_MINS
) -> DataFrame:
    """Count gaps in each series' run cadence by duration.

    Many gaps of equal duration suggest a different model cadence; a few long ones suggest outages.
    """
    return quality.gap_histogram(
        _find_delivery_gaps(_read_deliveries(spark, input_dir), cadence_mins), SERIES
    )


def rows_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per series and creation year."""
    return quality.rows_per_year(
        _aggregate_deliveries(spark, input_dir, "creation_date"), SERIES
    )


def horizon_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per series and horizon.

    Every horizon should have about as many rows as there are runs.
    """
    return quality.horizon_histogram(
        _aggregate_deliveries(spark, input_dir, "horizon_mins"), SERIES
    )


def daily_counts_and_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily row counts and mean capacity per series, including days without forecasts.

    Capacity should only increase gradually, so a sudden change suggests a bad join.
    """
    return _filled_daily_counts(
        _aggregate_deliveries(spark, input_dir, "creation_date")
    )


def delivery_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values per series and column."""
    return quality.null_counts(_aggregate_deliveries(spark, input_dir), SERIES)


def unexpected_horizons(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the delivered rows whose horizon is unknown or outside 0 to 48 hours."""
    unexpected = quality.unexpected_horizons(_read_deliveries(spark, input_dir))
    return unexpected.select(
        *SERIES, "batch_no", *DELIVERY_TIMES, "generation_mw", "horizon_hours"
    )


def overlapping_inits(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the init times that block an append because they appear in more than one batch."""
    return combine.find_overlapping_inits(_read_deliveries(spark, input_dir), SERIES)


def spot_check_run(
    spark: SparkSession,
    input_dir: str,
    *,
    run_no: int = 11,
    init: TimestampLike | None = None,
    tail_rows: int = 20,
) -> DataFrame:
    """Select one run per series, numbering its periods and flagging its last ``tail_rows`` rows.

    Selects the run created at ``init`` if given, otherwise the ``run_no``-th earliest. Series
    without a matching run are omitted.
    """
    deliveries = _read_deliveries(spark, input_dir)
    if init is not None:
        deliveries = spot_checks.filter_by_init(deliveries, init)
        run_no = 1
    rows = checkpoint_summary(
        spot_checks.select_run_rows(
            deliveries, spot_checks.select_nth_init(deliveries, run_no, SERIES)
        )
    )
    return spot_checks.run_preview(rows, SERIES, tail_rows).select(
        *SERIES,
        "init_time",
        "period_no",
        START,
        END,
        "horizon_hours",
        "generation_mw",
        "in_tail",
    )


def validate_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows to a table, quarantine the rest and count the written rows by verdict.

    The valid table is named ``deliveries``, so the output directory can be the next job's input.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    classified = quality.with_verdict(_read_deliveries(spark, input_dir))
    is_valid = col("verdict") == "ok"
    valid_rows = outputs.table("deliveries", classified.filter(is_valid))
    written_rows = valid_rows.unionByName(
        outputs.quarantine(classified.filter(~is_valid))
    )
    return written_rows.groupBy(*SERIES, "verdict").agg(count("*").alias("row_count"))


def detect_period_shift(
    spark: SparkSession,
    input_dir: str,
    *,
    shift_mins: Sequence[int] = timing.SHIFT_MINS,
) -> DataFrame:
    """Detect offsets in each batch's period timestamps by scoring it at several time shifts.

    Each forecast is compared with actual generation at its period end plus each of ``shift_mins``,
    using only rows with actuals at every shift. A best shift of 30 suggests that period starts were
    delivered as ends; -60 suggests that daylight saving time was treated as UTC.
    """
    inputs = Inputs(spark, input_dir)
    shifts = sorted(set(shift_mins))
    shifted_actuals = timing.pivot_shifted_actuals(
        normalise_actuals(inputs.table("national_readings")), shifts
    )
    batch_keys = [*SERIES, "batch_no"]
    return timing.error_by_shift(
        inputs.table("deliveries"), shifted_actuals, batch_keys, shifts
    )
