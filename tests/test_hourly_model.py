"""Tests for shard assembly, interpolation and MW conversion against hand-computed results."""

from datetime import datetime

from sunledger.operators.hourly import drop_incomplete_runs, interpolate_half_hour
from sunledger.plans.hourly_model import (
    assemble_cv_shards,
    hourly_shards_to_mw,
    lagged_mae,
)
from tests.support import (
    at,
    read_csv_rows,
    forecasts,
    reading_row,
    collect_sorted,
    write_tables,
)

IN_2019 = datetime(2019, 6, 1)
IN_2020 = datetime(2020, 6, 1)


def make_shard_rows(horizon_hours, year, *rows):
    file_name = f"Backtest_test_horizon_{horizon_hours}_year_{year}.csv"
    return [(1, file_name, line_no, *row) for line_no, row in enumerate(rows, 1)]


def test_interpolates_only_missing_midpoints_with_both_neighbours(spark):
    pred_by_horizon = {0: 0.0, 60: 10.0, 120: None, 240: 4.0, 270: 9.0, 300: 6.0}
    result_df = interpolate_half_hour(
        forecasts(spark, [(at(), *item) for item in pred_by_horizon.items()])
    )
    assert dict(
        collect_sorted(result_df, "horizon_mins", "pred")
    ) == pred_by_horizon | {30: 5.0, 90: None}
    assert collect_sorted(result_df.filter("interpolated"), "horizon_mins") == [
        (30,),
        (90,),
    ]


def test_drops_runs_with_missing_horizons_or_null_values(spark):
    rows = [(at(0), 0, 1.0), (at(0), 60, 1.0), (at(30), 0, 1.0)]
    rows += [(at(60), 0, 1.0), (at(60), 60, None)]
    assert collect_sorted(drop_incomplete_runs(forecasts(spark, rows))) == rows[:2]


def test_assembly_drops_year_with_missing_shard(spark, tmp_path):
    predictions = [(IN_2019, 0.5, 0.4, 0.6), (IN_2020, 0.1, 0.1, 0.1)]
    rows = (
        make_shard_rows(0, 2019, *predictions)
        + make_shard_rows(1, 2019, *predictions)
        + make_shard_rows(0, 2020, *predictions)
    )
    input_dir = write_tables(tmp_path, shard_rows=rows)
    assembled_df = assemble_cv_shards(spark, input_dir)
    assert collect_sorted(assembled_df, "init_time", "horizon_mins") == [
        (IN_2019, 0),
        (IN_2019, 60),
    ]
    only_2020_df = assemble_cv_shards(spark, input_dir, years=[2020])
    assert collect_sorted(only_2020_df, "init_time", "horizon_mins") == [(IN_2020, 0)]


def test_central_only_assembly_ignores_missing_percentiles(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", shard_rows=make_shard_rows(0, 2019, (IN_2019, 0.5, None, 0.6))
    )
    assert assemble_cv_shards(spark, input_dir).isEmpty()
    assemble_cv_shards(spark, input_dir, tmp_path / "out", central_only=True)
    expected = [["Init Time", "0 Hour Forecast"], ["2019-06-01 00:00:00+00:00", "0.5"]]
    assert read_csv_rows(tmp_path / "out/wide") == expected


def test_shards_are_interpolated_before_applying_night_threshold(spark, tmp_path):
    rows = make_shard_rows(0, 2019, (IN_2019, -0.25, -0.5, 0.125)) + make_shard_rows(
        1, 2019, (IN_2019, 0.75, 0.5, 1.0)
    )
    input_dir = write_tables(
        tmp_path / "in", shard_rows=rows, national_readings=[reading_row(IN_2019)]
    )

    hourly_shards_to_mw(spark, input_dir, tmp_path / "out", night_threshold=0.125)

    header, line = read_csv_rows(tmp_path / "out/wide/backtest_id=1")
    assert header == ["Init Time"] + [
        f"{prefix}{hours} Hour Forecast"
        for prefix in ("", "p10 ", "p90 ")
        for hours in (0, 0.5, 1)
    ]
    assert list(map(float, line[1:])) == [0, 250, 750, 0, 0, 500, 0, 562.5, 1000]


def test_lagged_mae_offsets_by_run_count_not_elapsed_time(spark, tmp_path):
    init_times = [at(0), at(30), at(600)]
    rows = [
        (run_id, 1, "hourly", init_time, 60, 0.5, None, None)
        for run_id, init_time in enumerate(init_times)
    ]
    readings = [reading_row(init_time, 300.0) for init_time in init_times]
    input_dir = write_tables(tmp_path, model_forecasts=rows, national_readings=readings)
    assert collect_sorted(lagged_mae(spark, input_dir, hours=[1, 2])) == [
        (1, 1, 1, 200.0),
        (1, 2, 0, None),
    ]
