"""Several input folders, and one job's output as the next one's input."""

import gzip
import re

import pytest
from pyspark.sql.functions import col, when

from sunledger.plans import blending, cubes, delivering, verifying
from sunledger.plans.inputs import Inputs
from sunledger.schemas import CREATED, END
from tests.support import (
    at,
    cell,
    read_csv_rows,
    delivered,
    make_wide_lines,
    reading_row,
    recorded_plans,
    collect_sorted,
    run_row,
    write_tables,
)


def test_each_input_directory_is_a_separate_delivery_batch(spark, tmp_path):
    first_batch = [delivered("a", at(), 30, 1.0), delivered("b", at(), 30, 5.0)]
    second_batch = [delivered("a", at(30), 30, 2.0), delivered("b", at(), 30, 6.0)]
    input_dirs = [
        write_tables(tmp_path / str(i), deliveries=rows)
        for i, rows in enumerate([first_batch, second_batch])
    ]
    appended_df = delivering.append_delivery_batches(
        spark, ",".join(input_dirs), tmp_path / "out"
    )
    assert collect_sorted(appended_df, "model", "generation_mw") == [("a", 1), ("a", 2)]
    assert [row[1] for row in read_csv_rows(tmp_path / "out/reports")[1:]] == ["b"]


def test_reads_all_cubes_and_prunes_partitions_by_date_range(spark, tmp_path):
    days = ["2022-03-01", "2022-05-01"]
    for i, day in enumerate(days):
        cells = [cell(i, "day_ahead", at(day=day), 30, float(i))]
        raw_dir = write_tables(tmp_path / f"raw{i}", run_cells=cells)
        cubes.store_forecast_cube(spark, raw_dir, tmp_path / day)
    write_tables(
        tmp_path / "observed",
        national_readings=[reading_row(at(day=day)) for day in days],
    )
    input_dirs = ",".join(str(tmp_path / name) for name in [*days, "observed"])
    all_rows = collect_sorted(
        delivering.backtest_to_delivery(spark, input_dirs), END, "generation_mw"
    )
    assert all_rows == [(at(30), 0), (at(0, days[1]), 0), (at(30, days[1]), 1)]

    with recorded_plans() as plans:
        may_df = delivering.backtest_to_delivery(
            spark, input_dirs, start=days[1], end="2022-05-02"
        )
    assert collect_sorted(may_df, "generation_mw") == [(1,)]
    (scan_plan,) = [plan for plan in plans if "PartitionFilters" in plan]
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ >= 2022-05.* <= 2022-05", scan_plan
    )
    assert "GreaterThanOrEqual(init_time,2022-05-01" in scan_plan


def test_rejects_ambiguous_or_missing_input(spark, tmp_path):
    first_dir, second_dir = (
        write_tables(tmp_path / name, wide_lines=make_wide_lines("m", "Init Time"))
        for name in "ab"
    )
    assert Inputs(spark, f"{first_dir},{first_dir}").table("wide_lines").count() == 1
    with pytest.raises(ValueError, match="several input folders"):
        Inputs(spark, f"{first_dir},{second_dir}").table("wide_lines")
    with pytest.raises(FileNotFoundError, match="no input folder"):
        Inputs(spark, f"{first_dir},{tmp_path / 'misspelt'}")


def test_blend_output_is_readable_as_model_forecasts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", model_forecasts=[run_row(1, "day_ahead", at(), 30, 5.0)]
    )
    blending.blend_intraday_day_ahead(spark, input_dir, tmp_path / "out")
    forecasts_df = Inputs(spark, tmp_path / "out").table("model_forecasts")
    assert collect_sorted(forecasts_df, "model", "init_time", "pred") == [
        ("blended", at(), 5)
    ]


def test_verification_flags_only_the_corrupted_delivery_value(spark, tmp_path):
    cells = [cell(1, "day_ahead", at(), horizon, 20.0) for horizon in (30, 450)]
    cells.append(cell(2, "intraday", at(), 450, 10.0))
    input_dir = write_tables(
        tmp_path / "in", run_cells=cells, national_readings=[reading_row(at())]
    )
    delivery_df = delivering.backtest_to_delivery(spark, input_dir, tmp_path / "sound")
    clean_result_df = verifying.verify_delivered_blend(
        spark, f"{input_dir},{tmp_path / 'sound'}"
    )
    assert collect_sorted(clean_result_df, "verdict") == [("ok",)] * 6

    # Deliberately corrupt one delivered value.
    corrupted_col = when(col("generation_mw") == 15, 16.0).otherwise(
        col("generation_mw")
    )
    delivery_df.withColumn("generation_mw", corrupted_col).write.parquet(
        str(tmp_path / "bad/delivery.parquet")
    )
    input_dirs = f"{input_dir},{tmp_path / 'bad'}"
    corrupted_result_df = verifying.verify_delivered_blend(
        spark, input_dirs, tmp_path / "out"
    )

    mismatches = collect_sorted(corrupted_result_df.filter("verdict != 'ok'"))
    assert mismatches == [(1, at(), 450, "pred", 10, 20, 15, 16, 1, "differs")]
    assert read_csv_rows(tmp_path / "out/reports/fault_counts")[1:] == [
        ["1", "differs", "1"]
    ]


def test_published_files_are_resolved_by_name_and_parsed_with_per_file_headers(
    spark, tmp_path
):
    date_suffix = "start_date=2022-03-01__end_date=2022-03-02"
    names = {
        version: f"forecast_v={version}__model_name_1=m__{date_suffix}"
        for version in ("9c", "10")
    }
    old_dir = write_tables(
        tmp_path / "old", national_readings=[reading_row(at(30), 10.0)]
    )
    (tmp_path / "new").mkdir()
    (tmp_path / f"old/{names['9c']}.csv").write_text(
        f"generation_mw,{END},{CREATED}\n13,{at(30)},{at()}\n99,{at(30)},{at(30)}\n"
    )
    csv_text = f"{CREATED},{END},generation_mw\n{at()},{at(30)},8"
    (tmp_path / f"new/{names['10']}.csv.gz").write_bytes(
        gzip.compress(csv_text.encode())
    )
    (tmp_path / f"new/{names['10']}.csv").write_text(f"{csv_text}000")
    input_dirs = f"{old_dir},{tmp_path / 'new'}"

    scores_df = verifying.compare_published_releases(spark, input_dirs, names=names)

    columns = (
        "model",
        "forecast_version",
        "inits",
        "common_inits",
        "mbe_0_8",
        "mae_8_36",
    )
    assert collect_sorted(scores_df, *columns) == [
        ("10", "10", 1, 1, -2, None),
        ("9c", "9c", 2, 1, 3, None),
    ]
    with pytest.raises(FileNotFoundError, match="forecast_v=11.csv.gz"):
        verifying.compare_published_releases(
            spark, input_dirs, names={"next": "forecast_v=11"}
        )


def test_alias_can_refer_to_nonstandard_file_name(spark, tmp_path):
    input_dir = write_tables(tmp_path, national_readings=[reading_row(at(30), 10.0)])
    (tmp_path / "trial 3.csv").write_text(
        f"{CREATED},{END},generation_mw\n{at()},{at(30)},8\n"
    )
    scores_df = verifying.compare_published_releases(
        spark, input_dir, names={"new": "trial 3"}
    )
    assert collect_sorted(scores_df, "model", "forecast_version", "mae_0_36") == [
        ("new", None, 2)
    ]
