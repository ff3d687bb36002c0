"""Tests for forecast blending rules, using hand-computed expected values."""

import pytest

from sunledger.operators import blend
from sunledger.plans.blending import blend_intraday_day_ahead
from sunledger.plans.delivering import (
    backtest_to_delivery,
    regional_backtest_to_delivery,
)
from tests.support import (
    NAN,
    at,
    cell,
    read_csv_rows,
    forecasts,
    make_df,
    reading_row,
    collect_sorted,
    write_tables,
)


def make_model_pairs(spark, base, overlay):
    rows = [(1, "base", *row) for row in base] + [
        (2, "overlay", *row) for row in overlay
    ]
    schema = "run_id long, model string, init_time timestamp_ntz, horizon_mins int, pred double"
    return blend.pair_models(make_df(spark, schema, rows), "base", "overlay")


def blended(spark, base, overlay, **options):
    return blend.blend_forecasts(
        blend.align_models(make_model_pairs(spark, base, overlay)), **options
    )


def test_blend_transitions_from_overlay_to_base_between_7_and_8_hours(spark):
    base = [(at(), horizon, 200.0) for horizon in (390, 420, 450, 480, 510)]
    overlay = [(at(), horizon, 100.0) for horizon in (390, 420, 450, 480)]
    expected = [(390, 100), (420, 125), (450, 150), (480, 175), (510, 200)]
    assert (
        collect_sorted(blended(spark, base, overlay), "horizon_mins", "pred")
        == expected
    )
    unweighted_df = blended(spark, base, overlay, weights={})
    assert collect_sorted(unweighted_df, "pred") == [(100,)] * 4 + [(200,)]


def test_audit_records_origin_of_each_value(spark):
    base = [(at(), 30, None), (at(), 360, None), (at(), 420, 200.0), (at(), 450, None)]
    overlay = [
        (at(), 360, 100.0),
        (at(), 450, 100.0),
        (at(), 480, 100.0),
        (at(30), 30, 100.0),
    ]
    audit_df = blend.build_blend_audit(
        blended(spark, base, overlay), [], "long", "short"
    )
    assert collect_sorted(
        audit_df, "init_time", "horizon_mins", "blended_mw", "origin"
    ) == [
        (at(), 30, None, "missing"),
        (at(), 360, 100, "short"),
        (at(), 420, 200, "long"),
        (at(), 450, None, "lost"),
        (at(), 480, 100, "short"),
    ]


def test_rejects_weights_outside_0_to_1(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        blend.scheduled_weight({420: 75})


def test_strict_blend_has_no_fallback_on_overlay_horizons(spark):
    base = [(at(), 360, 200.0), (at(), 420, 200.0), (at(), 510, 200.0)]
    pairs = make_model_pairs(spark, base, [(at(30), 360, 100.0), (at(30), 420, 100.0)])
    strict_df = blend.blend_strict(
        blend.align_densely(pairs, blend.horizon_layout(pairs))
    )
    expected = [(0, None), (360, None), (420, None), (510, 200)]
    assert collect_sorted(strict_df, "horizon_mins", "pred") == expected


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (blend.backfill_zero_horizon, [1, 10, 20, 4]),
        (
            lambda runs_df: blend.backfill_zero_horizon(runs_df, max_gap_mins=30),
            [1, 10, None, 4],
        ),
        (blend.overwrite_zero_horizon, [None, 10, 20, None]),
    ],
)
def test_fills_zero_horizon_from_previous_run(spark, fill, expected):
    rows = [(at(0), 0, 1.0), (at(0), 30, 10.0), (at(30), 0, 2.0), (at(30), 30, 20.0)]
    rows += [(at(120), 60, 30.0), (at(150), 0, 4.0)]
    zero_horizon_df = fill(forecasts(spark, rows)).filter("horizon_mins = 0")
    assert [
        value for _, value in collect_sorted(zero_horizon_df, "init_time", "pred")
    ] == expected


def test_blend_job_reports_missing_values_and_applies_options(spark, tmp_path):
    rows = [
        (1, 1, "day_ahead", at(0), 30, 200.0, None, NAN),
        (2, 1, "day_ahead", at(30), 30, 200.0, 1.0, 1.0),
        (3, 1, "day_ahead", at(60), 30, 200.0, 1.0, 1.0),
        (4, 1, "intraday", at(0), 30, 100.0, None, None),
    ]
    input_dir = write_tables(tmp_path / "in", model_forecasts=rows)

    result_df = blend_intraday_day_ahead(
        spark, input_dir, tmp_path / "out", end=at(60), weights={30: 0.1}
    )

    expected = [(at(0), 30, 190), (at(30), 0, 190), (at(30), 30, 200)]
    assert collect_sorted(result_df, "init_time", "horizon_mins", "pred") == expected
    report = dict(zip(*read_csv_rows(tmp_path / "out/reports/missing_before_blend")))
    assert report["runs"] == "2"
    assert (report["base_pred_missing"], report["base_p90_missing"]) == ("0", "1")
    assert (report["overlay_pred_missing"], report["overlay_p10_missing"]) == ("1", "2")


def test_converts_raw_runs_to_sorted_gzip_delivery(spark, tmp_path):
    cells = [
        cell(5, "day_ahead", at(30), 30, 30.0),
        cell(1, "day_ahead", at(0), 420, 200.0),
        cell(1, "day_ahead", at(0), 30, NAN),
        cell(9, "day_ahead", at(0), 30, 20.0),
        cell(9, "day_ahead", at(0), 420, 999.0),
        cell(2, "intraday", at(0), 420, 100.0),
        cell(2, "intraday", at(0), 30, 999.0, region=7),
        cell(6, "day_ahead", at(60), 30, 999.0),
    ]
    readings = [
        reading_row(at(0)),
        reading_row(at(30), capacity=101.0),
        reading_row(at(60), capacity=NAN),
    ]
    input_dir = write_tables(
        tmp_path / "in", run_cells=cells, national_readings=readings
    )

    backtest_to_delivery(spark, input_dir, tmp_path / "out")

    partition_dir = tmp_path / "out/delivery/backtest_id=1"
    assert {part.suffix for part in partition_dir.glob("part-*")} == {".gz"}
    header, *rows = read_csv_rows(partition_dir)
    assert ",".join(header) == (
        "forecasting_creation_datetime_utc,start_datetime_utc,end_datetime_utc,"
        "capacity_mwp,generation_mw_p10,generation_mw_p90,generation_mw"
    )
    assert rows == [
        [*[f"{at(minute)}+00:00" for minute in minutes], capacity, "", "", value]
        for *minutes, capacity, value in [
            (0, 0, 30, "100.0", "20.0"),
            (0, 390, 420, "100.0", "125.0"),
            (30, 0, 30, "101.0", "20.0"),
            (30, 30, 60, "101.0", "30.0"),
        ]
    ]


def test_regional_runs_without_capacity_are_reported(spark, tmp_path):
    cells = [cell(1, "day_ahead", at(), 30, 5.0, region) for region in (1, 2, 3)]
    readings = [
        reading_row(at(), region=1, capacity=11.0),
        reading_row(at(), region=2, capacity=None),
    ]
    input_dir = write_tables(tmp_path / "in", run_cells=cells, region_readings=readings)

    result_df = regional_backtest_to_delivery(spark, input_dir, tmp_path / "out")

    assert collect_sorted(result_df, "gsp_id", "capacity_mwp") == [(1, 11.0)]
    dropped_runs = read_csv_rows(tmp_path / "out/reports/runs_without_capacity")[1:]
    assert sorted(region for _, region, _ in dropped_runs) == ["2", "3"]
