"""Tests for forecast metrics against hand-calculated values."""

import pytest

from sunledger.plans import evaluating
from tests.support import (
    at,
    read_csv_rows,
    delivered,
    reading_row,
    collect_sorted,
    write_tables,
)

OBSERVED = [reading_row(at(minute), 10.0) for minute in range(0, 3 * 1440, 30)]


def tables(input_dir, delivery_rows):
    return write_tables(input_dir, deliveries=delivery_rows, national_readings=OBSERVED)


def test_band_mae_weights_horizons_equally_regardless_of_row_count(spark, tmp_path):
    rows = [delivered("a", at(0), 60, 12.0), delivered("a", at(30), 60, 6.0)]
    input_dir = tables(tmp_path, [*rows, delivered("a", at(0), 120, 19.0)])
    errors_by_horizon = collect_sorted(
        evaluating.compare_models(spark, input_dir), "horizon_mins", "mae", "mbe"
    )
    assert errors_by_horizon == [(60, 3, -1), (120, 9, 9)]
    errors_by_band = collect_sorted(
        evaluating.error_by_band(spark, input_dir), "band", "mae"
    )
    assert errors_by_band == [("0-36", 6), ("0-8", 6)]


def test_comparison_filters_by_common_inits_and_min_end_time(spark, tmp_path):
    rows = [delivered("a", at(0), 30, 11.0), delivered("a", at(30), 30, 15.0)]
    input_dir = tables(tmp_path / "in", [*rows, delivered("b", at(0), 30, None)])

    def collect_scores(*args, **options):
        scores_df = evaluating.compare_models(spark, input_dir, *args, **options)
        return collect_sorted(scores_df, "model", "n", "mae")

    assert collect_scores(tmp_path / "out") == [("a", 1, 1), ("b", 0, None)]
    assert {row[-1] for row in read_csv_rows(tmp_path / "out/reports")} == {
        "common_inits",
        "1",
    }
    assert collect_scores(common_inits=False) == [("a", 2, 3), ("b", 0, None)]
    assert collect_scores(common_inits=False, min_end=at(60)) == [("a", 1, 5)]


def test_observed_series_extends_to_end_of_next_day(spark, tmp_path):
    input_dir = tables(tmp_path, [delivered("a", at(360), 30, 1.0)])
    series_df = evaluating.comparison_series(spark, input_dir)
    end_times = collect_sorted(
        series_df.filter("series = 'observed'"), "end_datetime_utc"
    )
    assert end_times == [(at(minute),) for minute in range(390, 2880, 30)]


def test_pinball_loss_applies_asymmetric_quantile_weights(spark, tmp_path):
    row = (*delivered("a", at(), 30, None)[:-3], 12.0, 20.0, None)
    (scores,) = evaluating.quantile_scores(spark, tables(tmp_path, [row])).collect()
    assert scores[3:] == pytest.approx((1, 1.0, 0.0, 8.0, 0.9 * 2, 0.1 * 10))
