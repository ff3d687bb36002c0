"""Tests for decoding and storing run files. The corrupt files are synthetic."""

import io
import os
import zipfile
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from sunledger.plans import cubes
from sunledger.schemas import CUBE
from sunledger.sources.cubes import read_cube
from sunledger.sources.landed import read_run_files
from sunledger.sources.run_files import AXES, decode_run, ingest_run_files
from sunledger.sources.tables import read_table
from tests.run_archives import make_archive, make_run_arrays
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    cell,
    plan_of,
    collect_sorted,
    sample_data_dir,
    write_tables,
)


def with_oversized_shape_header(content):
    """Return a copy of the archive whose hindcast header declares a multi-terabyte array."""
    header, buffer = io.BytesIO(), io.BytesIO()
    header_fields = {"descr": "<f4", "fortran_order": False, "shape": (10**13,)}
    np.lib.format.write_array_header_1_0(header, header_fields)
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer, "w"
    ) as corrupt_zip:
        for name in source_zip.namelist():
            corrupt_zip.writestr(
                name, header.getvalue() if "hindcast" in name else source_zip.read(name)
            )
    return buffer.getvalue()


def build_expected_cells(file_id, backtest_id, model, _path, content):
    try:
        arrays = dict(np.load(io.BytesIO(content)))
    except Exception:
        return []
    init_time = arrays["init_time_utc"][0].astype("datetime64[us]")
    axes = [
        enumerate(arrays[name])
        for name in ("target_datetime_utc", "gsp_id", "output_label")
    ]
    rows = []
    for (t, target_time), (g, gsp_id), (q, label) in product(*axes):
        value = float(arrays["hindcast"][0, t, g, q])
        horizon_mins = (target_time - init_time) // np.timedelta64(1, "m")
        coords = (init_time.item(), int(horizon_mins), int(gsp_id), str(label))
        rows.append(
            (file_id, backtest_id, model, *coords, None if np.isnan(value) else value)
        )
    return rows


def build_expected_cube(files) -> pa.Table:
    return arrow_table(
        CUBE, [row for file in files for row in build_expected_cells(*file)]
    )


def test_decoded_sample_files_match_reference_implementation(spark):
    files = pq.read_table(f"{sample_data_dir()}/run_files.parquet").to_pylist()
    cube_df = cubes.compile_run_files(spark, sample_data_dir())
    assert_same_rows(
        cube_df.toArrow(), build_expected_cube(file.values() for file in files)
    )


def test_each_file_is_fully_compiled_or_quarantined(harsh_spark, tmp_path):
    valid_arrays = make_run_arrays()
    corrupt_files = {
        "null": None,
        "empty": b"",
        "cut short": make_archive(valid_arrays)[:-40],
        "flipped bits": make_archive(valid_arrays).replace(
            valid_arrays["hindcast"].tobytes(), bytes(48)
        ),
        "not an archive": b"<html>not found</html>",
        "false signature.npz": b"\x89HDF\r\n\x1a\n",
        "lying header": with_oversized_shape_header(make_archive(valid_arrays)),
        "no values": make_archive(valid_arrays | {"hindcast": None}),
        "wrong shape": make_archive(
            valid_arrays | {"hindcast": valid_arrays["hindcast"].reshape(1, 2, 3, 2)}
        ),
        "region twice": make_archive(valid_arrays | {"gsp_id": np.array([1, 1])}),
        "no init": make_archive(
            valid_arrays | {"init_time_utc": np.array(["NaT"], "datetime64[s]")}
        ),
        "pickled": make_archive(
            valid_arrays | {"output_label": np.array(["a", "b"], object)}
        ),
        "broken label": make_archive(
            valid_arrays | {"output_label": np.array([b"a", b"\xff"])}
        ),
    }
    valid_files = [
        (1, 1, "m", "small", make_archive(valid_arrays)),
        (2, 1, "m", "large", make_archive(make_run_arrays(1500))),
    ]
    files = valid_files + [
        (file_id, 1, "m", *item)
        for file_id, item in enumerate(corrupt_files.items(), 3)
    ]
    input_dir = write_tables(tmp_path / "in", run_files=files)

    cube_df = cubes.compile_run_files(harsh_spark, input_dir, tmp_path / "out")

    assert_same_rows(cube_df.toArrow(), build_expected_cube(valid_files))
    quarantine_df = harsh_spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    reasons = dict(collect_sorted(quarantine_df, "file_path", "reason"))
    assert set(reasons) == set(corrupt_files)
    assert "shape (1, 2, 3, 2)" in reasons["wrong shape"]


def test_run_directory_compiles_into_input_for_downstream_job(spark, tmp_path):
    rerun_arrays = make_run_arrays() | {
        "hindcast": np.full((1, 3, 2, 2), 9, np.float32)
    }
    arrays_by_path = {
        "7/a b+c/z.npz": make_run_arrays(),
        "7/a b+c/a.npz": rerun_arrays,
        "intraday/a.npz": rerun_arrays,
    }
    for mtime, (name, arrays) in enumerate(arrays_by_path.items(), 1_700_000_000):
        path = tmp_path / "in/runs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_archive(arrays))
        os.utime(path, (mtime, mtime))
    (tmp_path / "in/runs/intraday/empty.npz").touch()

    cubes.compile_run_files(spark, tmp_path / "in", tmp_path / "out")

    quantiles_df = cubes.pivot_region_quantiles(spark, tmp_path / "out")
    quantiles_df = quantiles_df.filter("gsp_id = 0 AND horizon_mins = 30")
    assert collect_sorted(quantiles_df, "backtest_id", "model", "pred") == [
        (0, "intraday", 9),
        (7, "a b+c", 0),
    ]
    (quarantined_row,) = spark.read.parquet(
        str(tmp_path / "out/quarantine.parquet")
    ).collect()
    assert quarantined_row.file_path.endswith("empty.npz")


def test_ingest_supports_custom_decoder(spark, tmp_path):
    arrays = make_run_arrays() | {
        "output_label": np.array([b"forecast_mw", "β".encode()])
    }
    input_dir = write_tables(tmp_path, run_files=[(1, 1, "m", "path", b"anything")])
    cells_df, _ = ingest_run_files(
        read_table(spark, input_dir, "run_files"), lambda content: arrays
    )
    assert_same_rows(
        cells_df.toArrow(),
        build_expected_cube([(1, 1, "m", "", make_archive(make_run_arrays()))]),
    )


def test_netcdf_decodes_like_npz(tmp_path):
    xarray = pytest.importorskip("xarray")
    arrays = make_run_arrays()
    axes = {name: arrays[name] for name in AXES}
    dataset = xarray.Dataset({"hindcast": (list(AXES), arrays["hindcast"])}, axes)
    dataset.transpose("gsp_id", ...).to_netcdf(tmp_path / "run.nc")
    np.testing.assert_equal(decode_run((tmp_path / "run.nc").read_bytes()), arrays)


def test_cube_is_partitioned_by_month_sorted_by_init_and_never_overwritten(
    spark, tmp_path
):
    init_times = [at(day * 1440) for day in (40, 3, 35, 1, 2)]
    rows = [
        cell(file_id, "intraday", init_time, 30, 1.0)
        for file_id, init_time in enumerate(init_times)
    ]
    input_dir = write_tables(tmp_path / "in", run_cells=rows)

    cubes.store_forecast_cube(spark, input_dir, tmp_path / "out")

    parts = sorted((tmp_path / "out/cube").rglob("part-*.parquet"))
    stored_init_times = [
        init_time
        for part in parts
        for init_time in pq.read_table(part)["init_time"].to_pylist()
    ]
    assert stored_init_times == sorted(init_times)
    april_df = read_cube(spark, str(tmp_path / "out/cube"), month="2022-04")
    assert april_df.count() == 2
    assert "PartitionFilters" in plan_of(april_df)
    with pytest.raises(AnalysisException, match="already exists"):
        cubes.store_forecast_cube(spark, input_dir, tmp_path / "out")


@pytest.mark.parametrize("fault", [MemoryError, ModuleNotFoundError])
def test_executor_error_fails_job_instead_of_quarantining_file(spark, tmp_path, fault):
    def decode(_):
        raise fault("made-up failure")

    input_dir = write_tables(
        tmp_path, run_files=[(1, 1, "m", "run", make_archive(make_run_arrays()))]
    )
    with pytest.raises(PythonException, match=fault.__name__):
        ingest_run_files(read_table(spark, input_dir, "run_files"), decode)


def test_files_with_same_mtime_get_unique_stable_ids_without_shuffle(spark, tmp_path):
    def write_run_file(name, mtime):
        (tmp_path / f"{name}.npz").write_bytes(b"never decoded")
        os.utime(tmp_path / f"{name}.npz", (mtime, mtime))

    for name in range(20):
        write_run_file(name, 10**9)
    initial_files = collect_sorted(
        read_run_files(spark, str(tmp_path)), "file_id", "file_path"
    )
    write_run_file("a rerun", 10**9 + 1)
    files_df = read_run_files(spark, str(tmp_path))

    assert len(dict(initial_files)) == 20
    assert collect_sorted(files_df, "file_id", "file_path")[:-1] == initial_files
    plan = plan_of(files_df.filter("file_bytes IS NOT NULL"))
    assert "Exchange" not in plan and "Window" not in plan
