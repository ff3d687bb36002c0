"""Tests for reading and writing tables and CSV files. All file contents are synthetic."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.operators import wide
from sunledger.operators.forecasts import pivot_quantiles
from sunledger.plans import (
    blending,
    cubes,
    delivering,
    evaluating,
    exchange,
    hourly_model,
)
from sunledger.sources import landed
from sunledger.sources.csv_files import read_csv, write_csv
from sunledger.sources.tables import SchemaError, read_table
from sunledger.sources.text_files import read_lines, write_lines, write_wide_csv
from tests.support import (
    at,
    cell,
    read_csv_rows,
    make_df,
    reading_row,
    collect_sorted,
    write_tables,
)

EDGE_CASE_NAMES = ["", "007", "A", "a", "trial β", "x/y=1 %2B+*", "_hidden", " "]
ACTUALS = [
    "installedcapacity_mwp,end_datetime_utc,generation_mw,capacity_mwp",
    "1000,2022-03-01 01:00:00+01:00,0,100",
    "1000,2022-03-01T00:30:00Z,10,100",
]


def put(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(path, "wt") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_read_table_fails_fast_on_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"gsp_id": ["0"]}), tmp_path / "national_readings.parquet")
    with pytest.raises(
        SchemaError, match="gsp_id is string, not bigint; datetime_gmt is missing"
    ):
        read_table(spark, tmp_path, "national_readings")


def test_read_table_accepts_tz_aware_timestamps_and_narrower_numeric_types(
    harsh_spark, tmp_path
):
    expected = reading_row(at(150, "2022-03-13"))
    path = f"{write_tables(tmp_path, national_readings=[expected])}/national_readings.parquet"
    table = pq.read_table(path)
    types = [
        pa.int32(),
        pa.timestamp("us", "UTC"),
        *[pa.float32()] * 3,
        pa.timestamp("ms", "UTC"),
    ]
    pq.write_table(table.cast(pa.schema(zip(table.column_names, types))), path)
    assert collect_sorted(read_table(harsh_spark, tmp_path, "national_readings")) == [
        expected
    ]


def test_job_rejects_output_path_inside_input_dir(spark, tmp_path):
    input_dir = write_tables(tmp_path, wide_lines=[], national_readings=[])
    for output_dir in (tmp_path, tmp_path / "wide_lines.parquet", f"{tmp_path}/x/../y"):
        with pytest.raises(ValueError, match="must lie outside"):
            delivering.format_wide_delivery(spark, input_dir, output_dir)


def test_csv_round_trip_preserves_edge_case_keys_and_double_precision(
    harsh_spark, tmp_path
):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    rows = [
        (name, at(150, "2022-03-13"), value)
        for name in EDGE_CASE_NAMES
        for value in values
    ]
    rows.append(("a", None, None))
    df = make_df(harsh_spark, "model string, time timestamp_ntz, value double", rows)
    write_csv(df, str(tmp_path / "csv"), ["model"], ["value"], "gzip")
    loaded_df = read_csv(harsh_spark, str(tmp_path / "csv"), df.schema, ["model"])
    assert collect_sorted(loaded_df) == collect_sorted(df)


def test_write_csv_splits_large_series_into_ordered_part_files(harsh_spark, tmp_path):
    df = harsh_spark.range(3000).selectExpr("1 AS series", "id * 7 % 3000 AS place")
    write_csv(df, str(tmp_path / "csv"), ["series"], ["place"])
    assert len(list((tmp_path / "csv/series=1").glob("part-*"))) > 1
    assert read_csv_rows(tmp_path / "csv") == [
        ["place"],
        *[[str(position)] for position in range(3000)],
    ]


def test_write_csv_splits_identical_rows_across_part_files(harsh_spark, tmp_path):
    df = harsh_spark.range(0, 3000, numPartitions=6).selectExpr(
        "1 AS series", "id * 0 AS place"
    )
    write_csv(df, str(tmp_path / "csv"), ["series"], ["place"])
    assert len(list((tmp_path / "csv/series=1").glob("part-*"))) > 1
    assert len(read_csv_rows(tmp_path / "csv")) == 1 + 3000


def test_lines_round_trip_verbatim_across_part_files(harsh_spark, tmp_path):
    lines = [
        "Init Time,x",
        '#a,"b",c\\',
        " spaces , kept ",
        ",",
        "é,β",
        *map(str, range(20)),
    ]
    rows = [(name, *line) for name in EDGE_CASE_NAMES[:2] for line in enumerate(lines)]
    lines_df = make_df(
        harsh_spark, "model string, line_no long, line_text string", rows
    )
    write_lines(lines_df, str(tmp_path / "text"), ["model"], lines_per_part=2)
    loaded_df = read_lines(
        harsh_spark, str(tmp_path / "text"), lines_df.select("model").schema
    )
    assert collect_sorted(loaded_df) == collect_sorted(lines_df)


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [f"{n},{'x' * (n % 37)}" if n % 50 else "" for n in range(1, 1200)]
    put(tmp_path / "big.csv", *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    lines_df = landed.read_csv_lines(session, str(tmp_path / "big.csv"))
    assert collect_sorted(lines_df) == [
        (0, "big.csv", *line) for line in enumerate(lines)
    ]


def test_pivot_and_melt_round_trip(spark, tmp_path):
    year_end = at(day="2021-12-31")
    rows = [
        (year_end, 60, "p90", 3.0),
        (year_end, 30, "pred", 1e-7),
        (at(), 30, "p10", 2.0),
    ]
    schema = (
        "init_time timestamp_ntz, horizon_mins int, quantile_name string, value double"
    )
    long_df = make_df(spark, schema, [*rows, (at(), 600, "pred", None)])

    wide_text = wide.pivot_to_wide(pivot_quantiles(long_df), keep_empty=False)
    write_wide_csv(wide_text, str(tmp_path / "m.csv.gz"), compression="gzip")

    header, *lines = read_csv_rows(tmp_path)
    prefixes = ["0.5", "p10 0.5", "p90 1.0"]
    assert header == ["Init Time", *[f"{prefix} Hour Forecast" for prefix in prefixes]]
    assert [line[1:] for line in lines] == [["1.0E-7", "", "3.0"], ["", "2.0", ""]]
    wide_with_empty = wide.pivot_to_wide(
        pivot_quantiles(long_df, keep_empty=True).drop("p90")
    )
    assert wide_with_empty.headers.first().line_text.count("10.0 Hour Forecast") == 2
    expected = [(f"{year_end}+00:00,1.0E-7,,,,,",), (f"{at()}+00:00,,,,2.0,,",)]
    assert collect_sorted(wide_with_empty.runs, "line_text") == expected
    melted_df = wide.melt_wide(landed.read_wide_csv(spark, str(tmp_path)), ["model"])
    assert collect_sorted(melted_df.dropna(), *long_df.columns) == sorted(rows)


def test_reads_wide_files_from_directory(spark, tmp_path):
    header = "Init Time,p10 0.5 Hour Forecast,0.5 Hour Forecast"
    put(tmp_path / "in/wide/3/intraday.csv.gz", header, f"{at()},1,2", "NaT,3,4")
    put(tmp_path / "in/wide/3/intraday.csv", header, f"{at()},8,9")
    put(tmp_path / "in/wide/other.csv", "Init Time,1 Hour Forecast\r", f"{at()},5\r")
    put(tmp_path / "in/actuals/national.csv", *ACTUALS)

    melted_df = exchange.melt_wide_forecasts(spark, tmp_path / "in", tmp_path / "out")
    formatted_df = delivering.format_wide_delivery(spark, tmp_path / "in")

    expected = [(0, "other", 5), (3, "intraday", 1), (3, "intraday", 2)]
    assert collect_sorted(melted_df, "backtest_id", "model", "cell_value") == expected
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert collect_sorted(quarantine_df) == [(3, "intraday", 2, "NaT,3,4")]
    assert collect_sorted(formatted_df, "capacity_mwp", "generation_mw") == [
        (100, 2),
        (100, 5),
    ]


def test_reads_and_scores_delivery_files_from_directory(spark, tmp_path):
    header = "generation_mw,end_datetime_utc,forecasting_creation_datetime_utc"
    delivery_dir = tmp_path / "in/delivery"
    put(
        delivery_dir / "forecast_v=9.csv.gz",
        header,
        f"13,{at(30)},{at()}",
        f"nan,,{at()}",
    )
    put(delivery_dir / "forecast_v=9.csv", header, f"99,{at(30)},{at()}")
    put(delivery_dir / "forecast_v=9.csv.gz.tmp", header, f"99,{at(30)},{at()}")
    put(delivery_dir / "old.csv", header, f"6,{at(90)}+01:00,{at()}")
    put(tmp_path / "in/actuals/national.csv", *ACTUALS)

    loaded_df = exchange.load_model_set(spark, tmp_path / "in", tmp_path / "out")
    scores_df = evaluating.compare_models(spark, tmp_path / "in")

    assert collect_sorted(loaded_df, "line_no", "generation_mw") == [
        (1, 6),
        (1, 13),
        (2, None),
    ]
    assert sorted(read_csv_rows(tmp_path / "out/reports")[1:]) == [
        ["0", "forecast_v=9.csv.gz", "2", "1", "1"],
        ["0", "old.csv", "1", "0", "0"],
    ]
    assert collect_sorted(scores_df, "model", "mbe") == [
        ("forecast_v=9", 3),
        ("old", -4),
    ]
    single_file_df = landed.read_delivery_csv(spark, str(delivery_dir / "old.csv"))
    assert collect_sorted(single_file_df) == [(at(), None, at(30), None, None, None, 6)]


def test_reads_shards_from_directory(spark, tmp_path):
    shards_dir = tmp_path / "shards"
    put(
        shards_dir / "Backtest_horizon_0_year_2022.csv",
        ",pred,p10,p90",
        f"{at()},2,1,3",
    )
    put(
        shards_dir / "Backtest_test_horizon_1_year_2022.csv",
        ",p90,x,p10,pred",
        f"{at()},6,,4,5",
    )
    put(shards_dir / "notes.csv", "something,else", "1,2")
    assembled_df = hourly_model.assemble_cv_shards(spark, tmp_path)
    assert collect_sorted(assembled_df) == [
        (0, at(), 0, 2, 1, 3),
        (0, at(), 60, 5, 4, 6),
    ]


def test_strict_export_rejects_backtest_with_duplicate_cells(spark, tmp_path, caplog):
    slabs = [
        (slab_id, 1, at(), None, 0, b"forecast_mw", [30], [1.0]) for slab_id in (1, 2)
    ]
    input_dir = write_tables(tmp_path / "in", cube_slabs=slabs)
    assert exchange.export_point_wide_strict(
        spark, input_dir, tmp_path / "out"
    ).isEmpty()
    assert read_csv_rows(tmp_path / "out/wide") == []
    assert "backtests refused for repeated cells" in caplog.text


def test_malformed_slabs_are_quarantined_with_reason(spark, tmp_path):
    slabs_by_reason = {
        "no init time": (None, None, 0, b"a", [30], [1.0]),
        "label is not UTF-8": (at(), None, 0, b"\xff", [30], [1.0]),
        "a list is null": (None, at(), 0, b"a", [30], None),
        "lists differ in length": (at(), at(), 0, b"a", [30], []),
        "lists are empty": (at(), at(), 0, b"a", [], []),
    }
    rows = [
        (slab_id, 1, *slab) for slab_id, slab in enumerate(slabs_by_reason.values())
    ]
    input_dir = write_tables(tmp_path / "in", cube_slabs=rows)
    assert cubes.flatten_cube_slabs(spark, input_dir, tmp_path / "out").isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert collect_sorted(quarantine_df, "slab_id", "reason") == list(
        enumerate(slabs_by_reason)
    )


def test_read_model_set_parses_series_keys_from_partition_paths(spark, tmp_path):
    rows = [(-3, name, 1.0) for name in EDGE_CASE_NAMES if name]
    df = make_df(spark, "backtest_id long, model string, generation_mw double", rows)
    write_csv(df, str(tmp_path / "csv"), ["backtest_id", "model"])
    loaded_df = landed.read_model_set(spark, str(tmp_path / "csv"))
    assert collect_sorted(loaded_df, *df.columns) == sorted(rows)


def test_job_output_is_readable_by_downstream_jobs(spark, tmp_path):
    cells = [
        cell(1, "day_ahead", at(0), 420, 200.0),
        cell(2, "intraday", at(0), 420, 100.0),
    ]
    cells.append(cell(3, "day_ahead", at(30), 420, 50.0))
    readings = [reading_row(at(0)), reading_row(at(30))]
    raw_dir = write_tables(
        tmp_path / "raw", run_cells=cells, national_readings=readings
    )
    export_dir, first_dir, second_dir = (
        tmp_path / name for name in ("exported", "first", "second")
    )

    exchange.export_national_wide(spark, raw_dir, export_dir)
    delivering.blend_wide_to_delivery(
        spark, f"{export_dir},{raw_dir}", first_dir, end=at(30)
    )
    delivering.backtest_to_delivery(spark, raw_dir, second_dir, start=at(30))
    appended_df = delivering.append_delivery_batches(spark, f"{first_dir},{second_dir}")

    assert collect_sorted(appended_df, "backtest_id", "generation_mw") == [
        (1, 50),
        (1, 125),
    ]
    assert collect_sorted(blending.overlay_forecasts(spark, export_dir), "pred") == [
        (50,),
        (100,),
    ]
