"""Tests for jobs that build or reshape forecasts against hand-computed results."""

import pytest

from sunledger.plans import (
    auditing,
    blending,
    cubes,
    delivering,
    exchange,
    hourly_model,
    legacy,
)
from sunledger.schemas import CREATED, END, START
from tests.support import (
    NAN,
    at,
    cell,
    delivered,
    make_wide_lines,
    reading_row,
    run_row,
)

PERIOD_COLUMNS = (CREATED, END, "generation_mw")


def make_shard_row(
    horizon_hours: int, line_no: int, init_time, value, year: int = 2022, p10=0.125
) -> tuple:
    return (
        1,
        f"Backtest_test_horizon_{horizon_hours}_year_{year}.csv",
        line_no,
        init_time,
        value,
        p10,
        1.0,
    )


@pytest.fixture
def legacy_tables():
    """Hourly-model runs at minutes 0, 30 and 60 (250 MW at 0h, 750 MW at 1h); intraday runs only at 30."""
    return {
        "shard_rows": [
            make_shard_row(horizon_hours, run + 1, at(30 * run), value)
            for run in range(3)
            for horizon_hours, value in enumerate([0.25, 0.75])
        ],
        "model_forecasts": [
            run_row(1, "intraday_nosat", at(30), 30, 7.0),
            run_row(2, "intraday", at(30), 30, 9.0),
        ],
        "national_readings": [reading_row(at(30 * run)) for run in range(3)],
    }


def test_point_delivery_zeroes_night_values_scales_fractions_and_keeps_duplicates(
    worked,
):
    header = "Init Time,1 Hour Forecast,p10 1 Hour Forecast,2 Hour Forecast"
    lines = make_wide_lines(
        "hourly", header, f"{at()},0.000234,9,0.5", f"{at(30)},1,1,1"
    )
    lines += make_wide_lines(
        "other", header, f"{at()},0.0001", f"{at()},3,4,x", "NaT,1,1,1"
    )
    run_job = worked(wide_lines=lines, national_readings=[reading_row(at())])
    assert run_job(
        delivering.format_point_delivery, "model", START, END, "generation_mw"
    ) == [
        ("hourly", at(30), at(60), 0),
        ("hourly", at(90), at(120), 500),
        ("other", at(30), at(60), 0.0001),
        ("other", at(30), at(60), 3),
        ("other", at(90), at(120), None),
        ("other", at(90), at(120), None),
    ]


def test_quantile_delivery_anchors_hourly_model_at_period_start(worked):
    header = "Init Time,1 Hour Forecast,1.0 Hour Forecast,p10 1 Hour Forecast,2 Hour Forecast"
    lines = make_wide_lines("hourly", header, f"{at()},0.25,0.5,0.00024,")
    lines += make_wide_lines("other", header, f"{at()},,2,,", f"{at()},3,4,5,")
    run_job = worked(wide_lines=lines, national_readings=[reading_row(at())])
    columns = (
        "model",
        START,
        END,
        "generation_mw",
        "generation_mw_p10",
        "generation_mw_p90",
    )
    assert run_job(delivering.format_quantile_delivery, *columns) == [
        ("hourly", at(60), at(90), 250, 0, None),
        ("other", at(30), at(60), 2, 5, None),
    ]


def test_history_is_not_blended_or_used_to_fill_zero_horizon(worked):
    rows = [
        run_row(run, "long_range", at(30 * run), horizon, 100.0 + run)
        for run in range(4)
        for horizon in (0, 30, 420)
    ]
    rows += [run_row(10 + run, "intraday", at(30 * run), 420, 1.0) for run in (0, 1)]
    run_job = worked(model_forecasts=rows)
    columns = ("init_time", "horizon_mins", "pred", "blended")
    assert run_job(
        blending.blend_with_history, *columns, cutover=at(30), end=at(60)
    ) == [
        *[(at(0), horizon, 100, False) for horizon in (0, 30, 420)],
        (at(30), 0, 101, True),
        (at(30), 30, 101, True),
        (at(30), 420, 0.75 * 1 + 0.25 * 101, True),
        (at(60), 0, 101, True),
        (at(60), 30, 102, True),
        (at(60), 420, 102, True),
    ]


def test_legacy_shard_delivery_prefers_satellite_run(worked, legacy_tables):
    result = worked(**legacy_tables)(
        legacy.legacy_shards_to_delivery, *PERIOD_COLUMNS, cutover=at(30)
    )
    assert [value for _, _, value in result] == [
        250,
        500,
        750,
        250,
        9,
        750,
        9,
        500,
        750,
    ]


def test_legacy_point_delivery_has_no_fallback(worked, legacy_tables):
    result = worked(**legacy_tables)(
        legacy.legacy_point_delivery, *PERIOD_COLUMNS, cutover=at(30)
    )
    assert [value for _, _, value in result] == [
        250,
        500,
        750,
        None,
        9,
        750,
        9,
        None,
        750,
    ]


def test_empty_day_ahead_runs_are_dropped_from_wide_and_raw_inputs(worked):
    header = "Init Time,0.5 Hour Forecast"
    run_job = worked(
        wide_lines=make_wide_lines(
            "day_ahead", header, f"{at()},", f"{at()},5", f"{at(30)},"
        )
        + make_wide_lines("intraday", header, f"{at(30)},7"),
        run_cells=[
            cell(1, "day_ahead", at(), 30, NAN),
            cell(2, "day_ahead", at(), 30, 5.0),
            cell(3, "day_ahead", at(30), 30, NAN),
            cell(4, "intraday", at(30), 30, 7.0),
        ],
        national_readings=[reading_row(at()), reading_row(at(30))],
    )
    for job in (delivering.blend_wide_to_delivery, delivering.backtest_to_delivery):
        assert run_job(job, *PERIOD_COLUMNS) == [(at(), at(30), 5)]


def test_run_outside_window_determines_whether_blend_weight_applies(worked):
    cells = [
        cell(1, "day_ahead", at(-9000), 420, 1.0),
        cell(2, "day_ahead", at(), 30, 5.0),
    ]
    cells += [cell(3, "intraday", at(), horizon, 8.0) for horizon in (420, 450)]
    run_job = worked(run_cells=cells, national_readings=[reading_row(at())])
    result = run_job(delivering.backtest_to_delivery, END, "generation_mw", start=at())
    assert result == [(at(30), 5), (at(450), 8)]


def test_zero_horizon_is_stale_after_gap(worked):
    rows = [
        run_row(minute, "day_ahead", at(minute), 30, float(minute))
        for minute in (0, 30, 120)
    ]
    result = worked(model_forecasts=rows)(blending.stale_zero_horizons)
    assert result == [(1, at(120), at(30), 90, 30)]


def test_strip_quantile_columns_pads_and_truncates_lines_and_requires_header(worked):
    lines = make_wide_lines("m", "t,p10x,P90,p90 1,b", "1,2,3,4,5,6", "", "1,2") + [
        (1, "bare", 1, "1,2")
    ]
    result = worked(wide_lines=lines)(
        exchange.strip_quantile_columns, "line_no", "line_text"
    )
    assert result == [(0, "t,P90,b"), (1, "1,3,5"), (3, "1,,")]


def test_file_is_complete_when_it_has_all_model_horizons(worked):
    cells = [cell(1, "m", at(), horizon, 1.0) for horizon in (30, 60, 60)]
    cells += [cell(2, "m", at(30), 30, NAN), cell(2, "m", at(30), 30, 1.0, region=4)]
    columns = (
        "file_id cells repeated_rows missing_cells expected_cells is_complete".split()
    )
    result = worked(run_cells=cells)(cubes.run_file_completeness, *columns)
    assert result == [(1, 2, 1, 0, 2, True), (2, 2, 0, 1, 4, False)]


def test_reversals_are_counted_only_between_consecutive_revisions(worked):
    values = [10.0, 14.0, 12.0, 12.0, 18.0]
    cells = [
        cell(n, "m", at(30 * n), 300 - 30 * n, value) for n, value in enumerate(values)
    ]
    rerun = cell(9, "m", at(), 300, 99.0)
    assert worked(run_cells=[*cells, rerun])(cubes.forecast_revisions) == [
        (1, "m", 0, 4, 3, 6, 1)
    ]


def test_shard_coverage_uses_horizon_zero_as_baseline(worked):
    other_year = at(day="2021-01-01")
    rows = [
        make_shard_row(0, 1, at(), 0.1),
        make_shard_row(0, 2, at(30), 0.1),
        make_shard_row(0, 3, other_year, NAN),
    ]
    rows += [
        make_shard_row(1, 1, at(), 0.1, p10=None),
        make_shard_row(1, 2, at(), 0.1),
        make_shard_row(41, 1, at(), 0.1),
    ]
    result = worked(shard_rows=rows)(hourly_model.cv_shard_coverage)
    assert len(result) == 7 * 41
    assert result[0] == (1, 2016, 0, 0, 0, 0, 0, 0)
    assert [row[2:] for row in result[-41:-38]] == [
        (0, 1, 3, 2, 0, 0),
        (1, 1, 2, 1, 1, 1),
        (2, 0, 0, 0, 0, 2),
    ]


def test_spot_check_selects_run_by_number_or_init_time(worked):
    rows = [delivered("a", at(), 30, 0.0)]
    rows += [delivered("a", at(30), horizon, 1.0) for horizon in (30, 60, 60, 90)]
    run_job = worked(deliveries=rows)
    columns = ("period_no", "horizon_hours", "in_tail")
    expected = [(1, 0.5, False), (2, 1, True), (2, 1, True), (4, 1.5, True)]
    assert run_job(auditing.spot_check_run, *columns, run_no=2, tail_rows=2) == expected
    assert (
        run_job(auditing.spot_check_run, *columns, init=at(30), tail_rows=2) == expected
    )
    assert run_job(auditing.spot_check_run, init=at(15)) == []
