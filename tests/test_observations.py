"""Tests for readings, the regional grid and profiles against hand-computed results."""

import random
from datetime import datetime

import pytest

from sunledger.plans import observing, profiling
from tests.support import (
    NAN,
    at,
    read_csv_rows,
    reading_row,
    collect_sorted,
    write_tables,
)


def test_latest_revision_replaces_reading_even_if_null(spark, tmp_path):
    rows = [
        reading_row(at(60), 0.1 + 0.2),
        reading_row(at(30), 5.0),
        reading_row(at(30), NAN, updated=at(999)),
    ]
    input_dir = write_tables(tmp_path / "in", national_readings=rows)
    actuals_df = observing.prepare_national_actuals(spark, input_dir, tmp_path / "out")
    expected = [(at(30), None), (at(60), 0.1 + 0.2)]
    assert collect_sorted(actuals_df, "end_datetime_utc", "generation_mw") == expected
    first_line = [f"{at(0)}+00:00", f"{at(30)}+00:00", "", "100.0", "1000.0"]
    assert read_csv_rows(tmp_path / "out/actuals")[1] == first_line


def test_grid_seeds_start_forward_fills_null_readings_and_zeroes_unusable_regions(
    spark, tmp_path
):
    rows = [
        reading_row(at(0), 1.0),
        reading_row(at(45), 2.0),
        reading_row(at(50), 3.0),
        reading_row(at(130), 4.0),
    ]
    rows += [reading_row(at(30), 5.0, region=1), reading_row(at(90), None, region=1)]
    rows += [
        reading_row(at(60), 7.0, region=2),
        *[reading_row(at(0), 8.0, region=3)] * 2,
    ]
    input_dir = write_tables(tmp_path / "in", region_readings=rows)

    grid_df = observing.build_region_grid(
        spark, input_dir, tmp_path / "out", expected_regions=[0, 4]
    )

    series = {}
    cells = collect_sorted(grid_df, "gsp_id", "status", "datetime_gmt", "generation_mw")
    for region, status, _, value in cells:
        series.setdefault((region, status), []).append(value)
    assert series == {
        (0, "ok"): [1, 1, 3, 3, 3],
        (1, "seeded"): [5, 5, 5, None, None],
        (2, "unseeded"): [0] * 5,
        (3, "repeated"): [0] * 5,
        (4, "unseeded"): [0] * 5,
    }
    assert len(read_csv_rows(tmp_path / "out/reports/unusable_regions")) == 1 + 3


def test_grid_forward_fills_across_blocks_and_into_requested_range(spark, tmp_path):
    week_mins, start = 7 * 1440, 600
    boundaries = [
        0,
        start,
        start + week_mins,
        start + week_mins - 1,
        start + 5 * week_mins + 1,
        9 * week_mins,
    ]
    minutes = sorted({*boundaries, *random.Random(3).sample(range(2 * week_mins), 40)})
    input_dir = write_tables(
        tmp_path, region_readings=[reading_row(at(m), float(m)) for m in minutes]
    )

    grid_df = observing.build_region_grid(
        spark, input_dir, start=at(start), end=at(start + 6 * week_mins)
    )

    steps = range(start, start + 6 * week_mins + 1, 30)
    expected = [(at(step), max(m for m in minutes if m <= step)) for step in steps]
    assert collect_sorted(grid_df, "datetime_gmt", "generation_mw") == expected


def test_outages_span_missing_and_null_readings(spark, tmp_path):
    values = {
        0: 1.0,
        30: 1.0,
        60: 1.0,
        90: None,
        30_000: NAN,
        60_000: 1.0,
        60_060: None,
    }
    input_dir = write_tables(
        tmp_path, region_readings=[reading_row(at(m), v) for m, v in values.items()]
    )
    assert collect_sorted(observing.reading_outages(spark, input_dir)) == [
        (0, at(60), at(60_000), 59_940, 2),
        (0, at(60_000), None, 60, 1),
    ]


def test_national_report_computes_summary_and_yearly_energy(spark, tmp_path):
    rows = [
        reading_row(datetime(2020, 6, 1, 12), 1000.0, capacity=2000.0, installed=100.0),
        reading_row(datetime(2020, 6, 1, 13), 1000.0, capacity=0.0, installed=100.0),
        reading_row(datetime(2022, 1, 1), 0.0, installed=121.0),
    ]
    input_dir = write_tables(tmp_path / "in", national_readings=rows)

    report = profiling.national_generation_report(
        spark, input_dir, tmp_path / "out"
    ).first()

    assert report.annual_growth == pytest.approx(0.1)
    assert (report.best_month, report.best_utilisation, report.worst_month) == (
        6,
        50,
        1,
    )
    assert (report.peak_hour, report.daylight_hours) == (12, 0.5)
    header, *lines = read_csv_rows(tmp_path / "out/reports/yearly_energy")
    yearly_rows = [dict(zip(header, line)) for line in sorted(lines)]
    assert [row["energy_gwh"] for row in yearly_rows] == ["1.0", "0.0"]
    assert [row["energy_change_pct"] for row in yearly_rows] == ["", "-100.0"]
    assert len(read_csv_rows(tmp_path / "out/reports/summary_statistics")) == 1 + 2


def test_regional_report_ranks_missing_month_as_worst(spark, tmp_path):
    noon = datetime(2022, 1, 5, 12)
    rows = [
        reading_row(noon, value, region)
        for region, value in enumerate([30.0, 10.0, 20.0])
    ]
    input_dir = write_tables(tmp_path / "in", region_readings=rows)
    assert collect_sorted(profiling.total_generation_by_time(spark, input_dir)) == [
        (noon, 60, 30, 3)
    ]

    report = profiling.regional_generation_report(
        spark, input_dir, tmp_path / "out", include_national=False
    ).first()

    assert (report.regions, report.best_month, report.worst_month) == (
        2,
        "January",
        "February",
    )
    top_regions = read_csv_rows(tmp_path / "out/reports/top_regions")[1:]
    assert [line[:2] for line in top_regions] == [["1", "2"], ["2", "1"]]


@pytest.mark.parametrize(
    "report",
    [profiling.national_generation_report, profiling.regional_generation_report],
)
def test_report_raises_on_empty_readings(spark, tmp_path, report):
    with pytest.raises(ValueError, match="there are no"):
        report(spark, write_tables(tmp_path, national_readings=[], region_readings=[]))
