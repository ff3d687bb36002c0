"""Tests for formatting, combining, validating and publishing deliveries."""

import logging

import pytest

from sunledger.operators import combine, delivery, quality
from sunledger.plans import auditing
from sunledger.plans.delivering import (
    append_delivery_batches,
    publish_versioned_deliveries,
)
from sunledger.plans.inputs import Inputs
from sunledger.schemas import END, START
from sunledger.sources.publishing import PublicationError
from sunledger.sources.tables import read_table
from tests.support import (
    at,
    read_csv_rows,
    delivered,
    forecasts,
    make_df,
    reading_row,
    collect_sorted,
    write_tables,
)

QUANTILE_SCHEMA = (
    "init_time timestamp_ntz, horizon_mins int, pred double, p10 double, p90 double"
)
RELEASES = [
    ("a", "9c", "one", "1.0", "two", "2.0"),
    ("b", "8", "one", "0.9", "two", None),
]


def test_period_ends_or_starts_at_target_time(spark):
    run_df = forecasts(spark, [(at(360), 60, 1.0)])
    assert collect_sorted(delivery.add_period_bounds(run_df), START, END) == [
        (at(390), at(420))
    ]
    assert collect_sorted(delivery.add_period_bounds(run_df, True), START, END) == [
        (at(420), at(450))
    ]


def test_format_delivery_requires_capacity_and_at_least_one_value(spark, tmp_path):
    readings = [reading_row(at(0)), reading_row(at(30), capacity=None)]
    actuals_df = Inputs(
        spark, write_tables(tmp_path, national_readings=readings)
    ).national_actuals()
    rows = [(at(0), 30, None, None, None), (at(0), 60, 1.0, None, 3.0)]
    rows += [(at(30), 30, 1.0, 1.0, 1.0), (at(60), 30, 1.0, 1.0, 1.0)]
    formatted_df = delivery.format_delivery(
        make_df(spark, QUANTILE_SCHEMA, rows), actuals_df
    )
    assert collect_sorted(formatted_df) == [
        (at(0), at(30), at(60), 100.0, None, 3.0, 1.0)
    ]


def test_union_deduplicates_runs_only_if_all_values_match(spark):
    cells_by_run = {
        1: [(30, 0.0, None, None), (60, 2.0, None, None)],
        2: [(30, -0.0, None, None), (60, 2.0, None, None), (90, None, None, None)],
        3: [(30, 0.0, None, None), (60, 2.0, None, 0.0)],
    }
    rows = [
        (run_id, f"m{run_id}", at(), *cell)
        for run_id, cells in cells_by_run.items()
        for cell in cells * 2
    ]
    runs_df = make_df(spark, f"run_id long, model string, {QUANTILE_SCHEMA}", rows)
    assert collect_sorted(combine.union_distinct(runs_df), "run_id") == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    preferred_df = combine.union_distinct(runs_df, preferred="m2")
    assert set(collect_sorted(preferred_df, "run_id")) == {(2,), (3,)}
    assert set(
        collect_sorted(
            combine.deduplicate_runs_by_init(preferred_df, preferred="m3"), "run_id"
        )
    ) == {(3,)}


def test_concatenates_deliveries_only_if_disjoint(spark, tmp_path):
    rows = [delivered("a", at(0), 30, 1.0), delivered("a", at(30), 30, 2.0)]
    deliveries_df = read_table(
        spark, write_tables(tmp_path, deliveries=rows), "deliveries"
    )
    first_df = deliveries_df.filter("generation_mw = 1")
    second_df = deliveries_df.filter("generation_mw = 2")
    combined_df = combine.concat_disjoint(first_df.drop("capacity_mwp"), second_df)
    assert collect_sorted(combined_df, "generation_mw", "capacity_mwp") == [
        (1.0, None),
        (2.0, 100.0),
    ]
    with pytest.raises(ValueError, match="overlap"):
        combine.concat_disjoint(deliveries_df, second_df)


def test_append_rejects_overlapping_series_and_writes_the_rest(spark, tmp_path, caplog):
    rows = [
        delivered("fine", at(30), 30, 2.0, batch=2),
        *[delivered("fine", at(0), 30, 1.0)] * 2,
    ]
    rows += [
        delivered("clash", at(0), 30, 1.0),
        delivered("clash", at(0), 60, 1.0, batch=2),
    ]

    append_delivery_batches(
        spark, write_tables(tmp_path / "in", deliveries=rows), tmp_path / "out"
    )

    partition_dir = tmp_path / "out/delivery/backtest_id=1"
    assert [model_dir.name for model_dir in partition_dir.iterdir()] == ["model=fine"]
    assert [row[-1] for row in read_csv_rows(partition_dir)] == [
        "generation_mw",
        "1.0",
        "1.0",
        "2.0",
    ]
    rejected_rows = read_csv_rows(
        tmp_path / "out/reports/series_refused_for_overlapping_inits"
    )
    assert rejected_rows[1:] == [["1", "clash", f"{at()}+00:00", "1", "2", "2"]]
    assert any(
        r.levelno == logging.ERROR and "clash" in r.message for r in caplog.records
    )


def test_short_intervals_and_last_init_time_count_as_gaps(spark):
    init_times_df = make_df(
        spark, "init_time timestamp_ntz", [(at(m),) for m in (0, 30, 120, 135)]
    )
    gaps_df = quality.find_gaps(init_times_df)
    assert collect_sorted(gaps_df, "init_time", "gap_mins") == [
        (at(30), 90),
        (at(120), 15),
        (at(135), None),
    ]
    assert collect_sorted(quality.gap_histogram(gaps_df)) == [(15, 1), (90, 1)]
    assert collect_sorted(
        quality.missing_runs(gaps_df), "init_time", "missing_runs"
    ) == [(at(30), 2)]


def test_quality_checks_write_reports(spark, tmp_path):
    rows = [delivered("a", at(0), 30, 1.0), delivered("a", at(2880), 2910, None)]
    input_dir = write_tables(tmp_path / "in", deliveries=rows)

    summary = auditing.delivery_consistency_report(
        spark, input_dir, tmp_path / "out"
    ).first()
    auditing.find_init_gaps(spark, input_dir, tmp_path / "out")

    assert (summary.row_count, summary.unexpected_horizon_rows, summary.empty_days) == (
        2,
        1,
        1,
    )
    report_row_counts = {
        path.name: len(read_csv_rows(path)) - 1
        for path in (tmp_path / "out/reports").iterdir()
    }
    assert report_row_counts == {
        "rows_per_year": 1,
        "rows_and_capacity_per_day": 3,
        "rows_per_horizon": 2,
        "missing_per_column": 7,
        "unexpected_horizons": 1,
        "gaps": 2,
        "gap_histogram": 1,
    }


def test_validated_output_is_valid_input_for_downstream_job(spark, tmp_path):
    rows = [delivered("a", at(), 30, value) for value in (50.0, 101.0, None)]
    input_dir = write_tables(tmp_path / "in", deliveries=rows)
    auditing.validate_deliveries(spark, input_dir, tmp_path / "out")
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert collect_sorted(quarantine_df, "verdict") == [
        ("missing_value",),
        ("out_of_range",),
    ]
    assert collect_sorted(auditing.validate_deliveries(spark, tmp_path / "out")) == [
        (1, "a", "ok", 1)
    ]


def test_publishing_is_idempotent_and_never_overwrites_files(spark, tmp_path):
    rows = [
        delivered(model, at(day * 1440), 30, 1.0) for model in "abc" for day in (0, 2)
    ]
    input_dir = write_tables(tmp_path / "in", deliveries=rows, model_releases=RELEASES)
    output_dir = tmp_path / "out"
    date_suffix = "start_date=2022-03-01__end_date=2022-03-03.csv.gz"
    file_names = {
        "a": "forecast_v=9c__model_name_1=one__model_version_1=1.0"
        f"__model_name_2=two__model_version_2=2.0__{date_suffix}",
        "b": f"forecast_v=8__model_name_1=one__model_version_1=0.9__{date_suffix}",
    }
    expected = [(1, model, name, 2) for model, name in file_names.items()]

    assert (
        collect_sorted(publish_versioned_deliveries(spark, input_dir, output_dir))
        == expected
    )
    assert (
        len(
            read_csv_rows(
                output_dir / "published/backtest_id=1/model=a" / file_names["a"]
            )
        )
        == 3
    )
    assert read_csv_rows(output_dir / "attempts/1")[1:] == [
        ["1", "c", "the model has no release"]
    ]

    published_paths = sorted((output_dir / "published").rglob("*"))
    assert (
        collect_sorted(publish_versioned_deliveries(spark, input_dir, output_dir))
        == expected
    )
    write_tables(tmp_path / "in", deliveries=[delivered("a", at(), 30, 9.0), *rows[1:]])
    with pytest.raises(PublicationError, match="forecast_v=9c"):
        publish_versioned_deliveries(spark, input_dir, output_dir)
    assert sorted((output_dir / "published").rglob("*")) == published_paths
