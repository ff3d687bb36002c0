"""Tests for jobs on regional readings against hand-computed results."""

from datetime import date

import pytest

from sunledger.plans import fitting, observing, profiling
from tests.support import (
    NAN,
    at,
    read_csv_rows,
    reading_row,
    collect_sorted,
    write_tables,
)

# Region 0 has no reading for the middle period, and region 5 starts too late to seed the forward fill.
MONTH_BOUNDARY_READINGS = [
    reading_row(at(-30), 6.0),
    reading_row(at(30), None),
    reading_row(at(30), 9.0, 5),
]


def test_reconciles_only_periods_with_national_and_regional_readings(worked):
    rows = [
        reading_row(at(), 40.0),
        reading_row(at(30), 99.0),
        reading_row(at(), 5.0, 3, capacity=0.0),
    ]
    rows += [
        reading_row(at(), 4.0, 1, capacity=10.0),
        reading_row(at(), 6.0, 2, capacity=10.0),
    ]
    result = worked(region_readings=rows)(observing.national_against_regions)
    assert result == [(date(2022, 3, 1), 1, 20, 5, 40, 50, 0.25)]


def test_period_ending_at_midnight_is_assigned_to_new_day(worked):
    rows = [reading_row(at(), 120.0), reading_row(at(-30), 1.0, capacity=0.0)]
    assert worked(region_readings=rows)(profiling.reading_calendar_features) == [
        (0, at(-30), date(2022, 2, 28), 23, 2, 2022, 59, "Monday", None),
        (0, at(), date(2022, 3, 1), 0, 3, 2022, 60, "Tuesday", 120),
    ]


def test_capacity_factor_is_ratio_of_means(worked):
    rows = [
        reading_row(at(), 10.0, capacity=10.0),
        reading_row(at(30), 10.0, capacity=70.0),
    ]
    rows += [
        reading_row(at(), NAN, 1, capacity=0.0),
        reading_row(at(), 0.0, 2, capacity=None),
    ]
    assert worked(region_readings=rows)(profiling.region_summary) == [
        (0, 10, 40, 1000, 25, True),
        (1, None, 0, 1000, 0, False),
        (2, 0, None, 1000, None, False),
    ]


def test_top_region_shares_with_and_without_national_total(worked):
    rows = [reading_row(at(), 20.0), reading_row(at(), None, 99)]
    rows += [reading_row(at(), 1.0, region) for region in range(1, 21)]
    assert worked(region_readings=rows)(profiling.top_region_shares) == [
        (False, 10, 10, 50),
        (False, 50, 20, 100),
        (False, 100, 20, 100),
        (True, 10, 10, 72.5),
        (True, 50, 21, 100),
        (True, 100, 21, 100),
    ]


def test_calendar_profile_and_yearly_change_average_per_timestamp_totals(worked):
    rows = [
        reading_row(at(), 3.0),
        reading_row(at(), 5.0, 1),
        reading_row(at(30), None),
    ]
    run_job = worked(region_readings=[*rows, reading_row(at(60, "2024-03-01"), 10.0)])
    profile = run_job(profiling.grid_calendar_profile)
    assert len(profile) == 36
    assert [row for row in profile if row[2:] != (0, 0)] == [
        ("hour", 0, 2, 4),
        ("hour", 1, 1, 10),
        ("month", 3, 3, 6),
    ]
    assert run_job(profiling.grid_yearly_change) == [
        (2022, 2, 4, None, None),
        (2024, 1, 10, 6, 150),
    ]


def test_missing_generation_is_imputed_from_national_yield(worked):
    rows = [
        reading_row(at(), 20.0),
        reading_row(at(30), 40.0),
        reading_row(at(), 5.0, 1, capacity=50.0),
    ]
    rows += [reading_row(at(30), NAN, region, capacity=50.0) for region in (1, 2)]
    result = worked(region_readings=rows)(fitting.impute_missing_generation)
    assert result == [(1, at(30), 1, 0.5, 10), (2, at(30), 0, 1, 20)]


def test_filled_grid_report_includes_forward_filled_readings_and_zero_filled_regions(
    worked,
):
    columns = (
        "cells",
        "generation_mean",
        "generation_max",
        "generation_missing",
        "active_regions",
    )
    result = worked(region_readings=MONTH_BOUNDARY_READINGS)(
        profiling.filled_grid_report, *columns
    )
    assert result == [(6, 2.4, 6, 1, 1)]


def test_grid_is_partitioned_by_month_and_profiled_without_source_readings(
    spark, tmp_path
):
    folder = write_tables(tmp_path / "in", region_readings=MONTH_BOUNDARY_READINGS)
    observing.build_region_grid(spark, folder, tmp_path / "built")
    partitions = sorted(
        path.name for path in (tmp_path / "built/grid.parquet").glob("year_month=*")
    )
    assert partitions == ["year_month=2022-02", "year_month=2022-03"]

    profile_df = profiling.profile_stored_grid(
        spark, tmp_path / "built", tmp_path / "out"
    )

    columns = (
        "gsp_id year_month cells generation_missing capacity_factor share_pct".split()
    )
    assert collect_sorted(profile_df, *columns) == [
        (0, "2022-02", 1, 0, 6, 100),
        (0, "2022-03", 2, 1, 6, 100),
        (0, "all", 3, 1, 6, 100),
        (5, "2022-02", 1, 0, 0, 0),
        (5, "2022-03", 2, 0, 0, 0),
        (5, "all", 3, 0, 0, 0),
    ]
    overview = dict(zip(*read_csv_rows(tmp_path / "out/reports/overview"), strict=True))
    assert (overview["cells"], overview["best_month"]) == ("6", "February")


def test_profiling_missing_or_empty_grid_raises(spark, tmp_path):
    folder = write_tables(tmp_path / "in", region_readings=[])
    with pytest.raises(FileNotFoundError, match="grid.parquet"):
        profiling.profile_stored_grid(spark, folder)
    assert observing.build_region_grid(spark, folder, tmp_path / "built").isEmpty()
    with pytest.raises(ValueError, match="is empty"):
        profiling.profile_stored_grid(spark, tmp_path / "built")
