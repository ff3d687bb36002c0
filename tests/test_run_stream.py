"""Tests for streaming ingestion of run files. File corruption and failures are simulated."""

import pytest
from pyspark.errors import StreamingQueryException

from sunledger.plans.cubes import compile_run_files
from sunledger.plans.inputs import Inputs
from sunledger.streaming import live_tables
from sunledger.streaming.feeds import SourceChangedError
from sunledger.streaming.jobs import stream_run_files
from tests.run_archives import make_archive, make_run_arrays
from tests.support import assert_same_rows, at, fail, collect_sorted, write_tables

COUNT_COLUMNS = ("model", "files", "cells", "quarantined_files")


@pytest.fixture
def land(tmp_path):
    def write_run_file(name: str, content: bytes) -> None:
        landing_dir = tmp_path / "in/runs/7/day ahead"
        landing_dir.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)

    return write_run_file


@pytest.fixture
def catch_up(spark, tmp_path):
    return lambda: collect_sorted(
        stream_run_files(spark, tmp_path / "in", tmp_path / "out"), *COUNT_COLUMNS
    )


def test_each_file_is_decoded_once_across_failure_and_restart(
    spark, land, catch_up, tmp_path, monkeypatch
):
    decoded_files = []
    original_ingest = live_tables.ingest_run_files
    original_absorb = live_tables.LiveRunFiles.absorb

    def record_and_ingest(files_df, decode):
        decoded_files.extend(
            path.rpartition("/")[2] for (path,) in collect_sorted(files_df, "file_path")
        )
        return original_ingest(files_df, decode)

    monkeypatch.setattr(live_tables, "ingest_run_files", record_and_ingest)
    land("first.npz", make_archive(make_run_arrays()))
    land("cut.npz", make_archive(make_run_arrays())[:100])
    land("empty.npz", b"")
    land("third.npz.part", b"still arriving")
    assert catch_up() == [("day ahead", 1, 12, 2)]

    land("second.npz", make_archive(make_run_arrays(init=at(day="2022-05-01"))))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            live_tables.LiveRunFiles,
            "absorb",
            lambda *args: fail(original_absorb(*args)),
        )
        catch_up()
    assert catch_up() == [("day ahead", 2, 24, 2)]

    assert sorted(decoded_files) == ["cut.npz", "first.npz", "second.npz"]
    reasons = collect_sorted(
        spark.read.parquet(str(tmp_path / "out/quarantine.parquet")), "reason"
    )
    assert reasons == [("BadZipFile: File is not a zip file",), ("the file is empty",)]
    batch_cube_df = compile_run_files(spark, tmp_path / "in")
    assert_same_rows(
        Inputs(spark, tmp_path / "out").cube().toArrow(), batch_cube_df.toArrow()
    )


def test_stream_fails_when_quarantined_empty_file_is_modified(land, catch_up):
    land("late.npz", b"")
    assert catch_up() == [("day ahead", 0, 0, 1)]
    land("late.npz", make_archive(make_run_arrays()))
    with pytest.raises(SourceChangedError, match="late.npz"):
        catch_up()


def test_stream_supports_run_files_table_as_source(catch_up, tmp_path):
    files = [
        (1, 7, "m", "a.npz", make_archive(make_run_arrays())),
        (2, 7, "m", "b.npz", None),
    ]
    write_tables(tmp_path / "in", run_files=files)
    assert catch_up() == [("m", 1, 12, 1)]


def test_checkpoint_tracks_manifests_instead_of_individual_files(
    spark, land, catch_up, tmp_path
):
    nested_dir = tmp_path / "in/runs/7/day ahead/2022/50% + é"
    for directory in (nested_dir, nested_dir / "_temporary"):
        directory.mkdir(parents=True)
        (directory / "cut.npz").write_bytes(make_archive(make_run_arrays())[:100])
    for name in (*range(20), ".hidden"):
        land(f"{name}.npz", make_archive(make_run_arrays()))
    assert catch_up() == [("day ahead", 20, 240, 1)]

    source_logs = (tmp_path / "out/checkpoint/sources/0").glob("[0-9]*")
    log_entries = [
        line
        for log in source_logs
        for line in log.read_text().splitlines()
        if "path" in line
    ]
    assert len(log_entries) == 3 and not any(".npz" in line for line in log_entries)
    binary_df = spark.read.format("binaryFile").load(str(nested_dir / "cut.npz"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert collect_sorted(quarantine_df, "file_path") == collect_sorted(
        binary_df, "_metadata.file_path"
    )


def test_stream_started_without_manifests_fails_instead_of_reprocessing(
    land, catch_up, tmp_path
):
    land("first.npz", make_archive(make_run_arrays()))
    (tmp_path / "out/feeds/runs").mkdir(parents=True)
    with pytest.raises(SourceChangedError, match="new output folder"):
        catch_up()
