"""Tests for replay, audit and profiling jobs against hand-computed results."""

from sunledger.plans import auditing, evaluating, hourly_model, profiling
from sunledger.schemas import CREATED
from tests.support import NAN, at, delivered, reading_row, run_row

MINUTES_PER_DAY = 1440
UNDATED_ROW = (1, "a", 1, None, None, at(30), None, None, None, NAN)
DELIVERED = [
    *[delivered("a", at(), 30, 12.0)] * 2,
    delivered("a", at(2 * MINUTES_PER_DAY), -90, None),
    UNDATED_ROW,
]
TWO_YEAR_READINGS = [
    reading_row(at(720, "2021-06-01"), 40.0, 3, installed=100.0),
    reading_row(at(720, "2021-06-01"), 99.0, 3, updated=at(0, "2021-01-01")),
    reading_row(at(0, "2021-12-01"), 0.0, 3, installed=100.0),
    reading_row(at(720, "2023-06-01"), 80.0, 3, capacity=400.0, installed=400.0),
    reading_row(at(780, "2023-06-01"), NAN, 3, installed=400.0),
]


def test_replay_falls_back_to_earlier_run_when_forecast_is_missing(worked):
    rows = [
        delivered("a", at(-horizon), horizon, float(horizon))
        for horizon in (-30, 30, 60, 300)
    ]
    rows += [
        delivered("a", at(-60), 60, 70.0, batch=2),
        delivered("a", at(-120), 120, NAN),
    ]
    run_job = worked(deliveries=rows, national_readings=[reading_row(at(), 10.0)])
    columns = ("lead_hours", "init_time", "generation_mw", "observed_mw")
    assert run_job(evaluating.replay_latest_forecasts, *columns) == [
        (0, at(-30), 30, 10),
        (1, at(-60), 65, 10),
        (2, at(-300), 300, 10),
        (4, at(-300), 300, 10),
    ]


def test_detects_period_starts_labelled_as_ends_and_breaks_ties_by_smallest_shift(
    worked,
):
    readings = [reading_row(at(30 * step), 10.0 * step) for step in range(6)]
    rows = [delivered("early", at(), 30 * step, 10.0 * step + 10) for step in range(6)]
    rows += [delivered("between", at(), 60, 5.0)]
    run_job = worked(deliveries=rows, national_readings=readings)
    result = run_job(
        auditing.detect_period_shift, "is_best", "model", "shift_mins", "n", "mae"
    )
    assert result[8:] == [(True, "between", -30, 1, 5), (True, "early", 30, 2, 0)]
    assert [row[-1] for row in result[:8]] == [5, 15, 25, 35, 30, 20, 10, 10]


def test_unnormalise_scales_fractions_to_mw_by_capacity_at_init_time(worked):
    values = {0: 0.5, 60: 0.000234, 120: -0.1, 180: NAN}
    rows = [
        run_row(1, "hourly", at(), horizon, value) for horizon, value in values.items()
    ]
    rows += [run_row(2, "hourly", at(), 0, 0.9), run_row(3, "hourly", at(30), 0, 0.9)]
    readings = [
        reading_row(at(), 7.0, installed=200.0),
        reading_row(at(60), installed=900.0),
    ]
    run_job = worked(model_forecasts=rows, national_readings=readings)
    result = run_job(
        hourly_model.unnormalise_forecasts, "horizon_mins", "pred", "actual_mw"
    )
    assert result == [(0, 100, 7), (60, 0, 7), (120, 0, 7), (180, None, 7)]


def test_forecast_errors_and_common_init_counts(worked):
    rows = [*DELIVERED, delivered("b", at(), 30, 7.0), delivered("b", at(60), 30, 7.0)]
    run_job = worked(deliveries=rows, national_readings=[reading_row(at(30), 10.0)])
    columns = ("model", "horizon_hours", "error_mw", "absolute_error_mw")
    expected_errors = [
        ("a", 0.5, 2, 2),
        ("a", 0.5, 2, 2),
        ("a", None, None, None),
        ("b", 0.5, -3, 3),
    ]
    assert run_job(evaluating.forecast_errors, *columns) == expected_errors
    assert run_job(evaluating.common_init_counts) == [
        (1, "a", 2, 2, 1),
        (1, "b", 2, 2, 1),
    ]


def test_horizon_histogram_daily_counts_and_null_counts(worked):
    run_job = worked(deliveries=DELIVERED)
    assert run_job(auditing.horizon_histogram) == [
        (1, "a", -90, -1.5, 1),
        (1, "a", 30, 0.5, 2),
    ]
    daily_stats = [row[3:] for row in run_job(auditing.daily_counts_and_capacity)]
    assert daily_stats == [(2, 100), (0, None), (1, 100)]
    assert dict(
        run_job(auditing.delivery_null_counts, "column_name", "missing_count")
    ) == {
        CREATED: 1,
        "start_datetime_utc": 1,
        "end_datetime_utc": 0,
        "capacity_mwp": 1,
        "generation_mw_p10": 4,
        "generation_mw_p90": 4,
        "generation_mw": 2,
    }


def test_region_statistics_and_growth(worked):
    run_job = worked(region_readings=TWO_YEAR_READINGS, national_readings=[])
    assert run_job(profiling.describe_generation) == [
        (3, "capacity_utilisation", 3, 20, 20, 0, 10, 20, 30, 40),
        (3, "generation_mw", 3, 40, 40, 0, 20, 40, 60, 80),
    ]
    growth = run_job(
        profiling.region_capacity_growth, "periods", "annual_growth", "daylight_hours"
    )
    assert growth == [(4, 1, round(1 / 3, 9))]
    assert run_job(profiling.yearly_energy_change) == [
        ("regional", 3, 2021, 0.02, 20, 20, 100, None, None, None, None),
        ("regional", 3, 2023, 0.04, 80, 20, 400, 0.02, 100, 300, 300),
    ]


def test_region_monthly_and_hourly_profiles(worked):
    run_job = worked(region_readings=TWO_YEAR_READINGS)
    expected_monthly = [(3, 6, 60, 30, True, False), (3, 12, 0, 0, False, True)]
    assert run_job(profiling.region_monthly_profile) == expected_monthly
    expected_hourly = [(3, 0, 0, False), (3, 12, 60, True), (3, 13, None, False)]
    assert run_job(profiling.region_hourly_profile) == expected_hourly
