"""Tests for scoring and fitting jobs against hand-computed results. Observed generation is mostly 10 MW."""

import math

from sunledger.plans import evaluating, fitting, verifying
from sunledger.schemas import END
from tests.support import at, cell, read_csv_rows, delivered, reading_row, run_row

MINUTES_PER_DAY = 1440


def make_constant_readings(*minutes: int) -> list[tuple]:
    return [reading_row(at(minute), 10.0) for minute in minutes]


def daily_errors(errors_by_day: dict[int, list[float]]) -> dict[str, list[tuple]]:
    return {
        "deliveries": [
            delivered("a", at(day * MINUTES_PER_DAY), 30, 10 + error)
            for day, errors in errors_by_day.items()
            for error in errors
        ],
        "national_readings": make_constant_readings(
            *[day * MINUTES_PER_DAY + 30 for day in errors_by_day]
        ),
    }


def test_persistence_baseline_lookback_depends_on_horizon(worked):
    run = worked(
        deliveries=[
            delivered("a", at(-horizon), horizon, 11.0)
            for horizon in (0, MINUTES_PER_DAY, MINUTES_PER_DAY + 30)
        ],
        national_readings=[
            *make_constant_readings(0),
            reading_row(at(-MINUTES_PER_DAY), 6.0),
            reading_row(at(-2 * MINUTES_PER_DAY), 10.0),
        ],
    )
    columns = ("horizon_mins", "mae", "baseline_mae", "mae_ratio")
    result = run(evaluating.skill_against_persistence, *columns)
    assert result == [
        (0, 1, 4, 0.25),
        (MINUTES_PER_DAY, 1, 4, 0.25),
        (MINUTES_PER_DAY + 30, 1, 0, None),
    ]


def test_month_and_hour_subtotals_are_weighted_by_row_count(worked):
    rows = [delivered("a", at(), 30, 12.0)] * 3 + [delivered("a", at(), 60, 4.0)]
    run = worked(deliveries=rows, national_readings=make_constant_readings(30, 60))
    metrics_by_hour = [(-1, 4, 3, 0), (0, 3, 2, 2), (1, 1, 6, -6)]
    expected = [
        ("a", month, *metrics) for month in (-1, 3) for metrics in metrics_by_hour
    ]
    assert run(evaluating.error_by_month_and_hour) == expected


def test_head_to_head_averages_duplicates_and_uses_shared_cases(worked):
    model_a_forecasts = [(30, 8.0), (30, 12.0), (60, 13.0), (90, 99.0)]
    rows = [delivered("a", at(), *forecast) for forecast in model_a_forecasts]
    rows += [delivered("B", at(), 30, 11.0), delivered("B", at(), 60, 7.0)]
    run = worked(deliveries=rows, national_readings=make_constant_readings(30, 60, 90))
    assert run(evaluating.model_head_to_head) == [(1, "B", "a", 2, 2, 1.5, 0, 1, 1)]


def test_worst_days_ranking_breaks_ties_by_earliest_date(worked):
    run = worked(**daily_errors({0: [1], 1: [5, -3], 2: [-4], 3: [9], 4: [2], 5: [1]}))
    result = run(evaluating.worst_forecast_days, "rank_no", "target_date", "mae", "mbe")
    ranked = [(date.day - 1, mae, mbe) for _, date, mae, mbe in result]
    assert ranked == [(3, 9, 9), (1, 4, 1), (2, 4, -4), (4, 2, 2), (0, 1, 1)]


def test_rolling_error_window_spans_seven_calendar_days(worked):
    run = worked(**daily_errors({0: [1, 1, 1], 6: [-5], 7: [3]}))
    result = run(
        evaluating.rolling_error_trend, "target_date", "n_7d", "mae_7d", "mbe_7d"
    )
    assert [row[1:] for row in result] == [(3, 1, 1), (4, 2, -0.5), (2, 4, -1)]


def test_bootstrap_interval_for_two_days_spans_daily_maes(worked):
    run = worked(**daily_errors({0: [1, 1, -1], 1: [5]}))
    assert run(fitting.bootstrap_mae_interval) == [(1, "a", 2, 2, 1, 5)]


def test_blend_is_scored_alongside_input_models(worked):
    rows = [
        run_row(1, "day_ahead", at(), 30, 13.0),
        run_row(1, "day_ahead", at(), 450, 16.0),
    ]
    rows += [
        run_row(2, "intraday", at(), 450, 8.0),
        run_row(3, "day_ahead", at(30), 60, None),
    ]
    run = worked(
        model_forecasts=rows, national_readings=make_constant_readings(30, 450)
    )
    assert run(evaluating.blend_error_by_horizon, "series", "horizon_mins", "mbe") == [
        ("blended", 0, 3),
        ("blended", 30, 3),
        ("blended", 450, 2),
        ("day_ahead", 30, 3),
        ("day_ahead", 450, 6),
        ("intraday", 450, -2),
    ]


def test_normalised_regional_error_excludes_zero_capacity(worked):
    run = worked(
        run_cells=[cell(1, "m", at(), 30, 14.0, 7), cell(2, "m", at(30), 30, 8.0, 7)],
        region_readings=[
            reading_row(at(30), 10.0, 7, capacity=50.0),
            reading_row(at(60), 10.0, 7, capacity=0.0),
        ],
    )
    assert run(evaluating.regional_error_by_horizon) == [("m", 7, 30, 2, 3, 1, 8)]


def test_linear_bias_correction_is_fitted_leave_one_year_out(worked):
    prior_year_time = at(day="2021-03-01")
    run = worked(
        deliveries=[
            delivered("a", prior_year_time, 0, 1.0),
            delivered("a", at(), 0, 4.0),
            delivered("a", at(), 30, 6.0),
        ],
        national_readings=[
            reading_row(prior_year_time, 3.0),
            reading_row(at(), 2.0),
            reading_row(at(30), 6.0),
        ],
    )
    assert run(fitting.learn_bias_correction) == [
        ("a", 2021, 2, 1, -6, 2, 2, 3),
        ("a", 2022, 1, 2, 0, 1, 1, 1),
    ]


def test_least_squares_blend_weights_are_clipped_to_unit_interval(worked):
    cases = [(0, 450, 6.0, 14.0), (30, 450, 2.0, 10.0), (0, 30, 12.0, 14.0)]
    rows = [
        run_row(init, "day_ahead", at(init), h, day_ahead_mw)
        for init, h, day_ahead_mw, _ in cases
    ]
    rows += [
        run_row(init + 1, "intraday", at(init), h, intraday_mw)
        for init, h, _, intraday_mw in cases
    ]
    run = worked(
        model_forecasts=rows, national_readings=make_constant_readings(30, 450, 480)
    )
    result = run(fitting.learn_blend_weights)
    assert result == [(30, 1, 0, 2, 4), (450, 2, 0.75, 2, round(math.sqrt(8), 9))]


def test_summed_regions_are_scaled_by_capacity_share(worked):
    forecasts = [12.0, 1.0, 3.0, 50.0]
    capacities = [100.0, 10.0, 15.0, 0.0]
    run = worked(
        run_cells=[
            cell(1, "m", at(), 30, value, region)
            for region, value in enumerate(forecasts)
        ],
        region_readings=make_constant_readings(30)
        + [
            reading_row(at(), 0.0, region, capacity=mwp)
            for region, mwp in enumerate(capacities)
        ],
    )
    assert run(verifying.score_summed_regions) == [(1, "m", 30, 1, 0.25, 2, 2, 6, 6)]


def test_trial_is_compared_with_first_backtest_with_matching_forecast(worked, tmp_path):
    backtest_forecasts = [(2, None), (3, 4.0), (3, 8.0), (4, 99.0)]
    run = worked(
        run_cells=[
            cell(1, "trial", at(), 30, 11.0),
            cell(2, "lonely", at(30), 30, 1.0),
        ],
        deliveries=[
            (backtest_id, *delivered("old", at(), 30, mw)[1:])
            for backtest_id, mw in backtest_forecasts
        ],
        national_readings=make_constant_readings(30, 60),
    )
    result = run(verifying.vet_trial_backtests, output_dir=tmp_path / "out")
    assert result == [(1, "trial", "old", 30, 1, 1, 4, 1, -4)]
    assert read_csv_rows(tmp_path / "out/reports/trials_without_a_shared_case")[1:] == [
        ["1", "lonely"]
    ]
    _, *band_rows = read_csv_rows(tmp_path / "out/reports/error_by_band")
    assert {row[3] for row in band_rows} == {"0-8", "0-36"}


def test_runs_are_selected_by_worst_day_or_init_time(worked, tmp_path):
    rows = [delivered("a", at(), 30, 13.0), delivered("a", at(), 60, 13.0)]
    rows += [delivered("a", at(30), 30, 15.0), delivered("b", at(), 90, 1.0)]
    run = worked(deliveries=rows, national_readings=make_constant_readings(30, 60))
    columns = ("model", "series", END, "error_mw")
    assert run(verifying.inspect_worst_runs, *columns) == [
        ("a", "a", at(30), 3),
        ("a", "a", at(60), 3),
        ("a", "b", at(90), None),
    ]
    options = {"inits": [at(30), at(45)], "output_dir": tmp_path / "out"}
    assert run(verifying.inspect_worst_runs, *columns, **options) == [
        (None, "a", at(60), 5)
    ]
    assert read_csv_rows(tmp_path / "out/reports")[1:] == [[f"{at(45)}+00:00"]]
    result = run(evaluating.comparison_series, "series", "generation_mw", init=at(30))
    assert result == [("a", 15), ("observed", 10)]
