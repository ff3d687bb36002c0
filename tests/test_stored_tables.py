"""Tests that table appends and upserts recover from a failure at any point."""

from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from sunledger.files import Location
from sunledger.plans.inputs import Inputs
from sunledger.schemas import DOUBLE, TIME, make_schema
from sunledger.sources import change_table
from sunledger.sources.change_table import ChangeTable
from sunledger.sources.cube_loads import IncrementalCube
from sunledger.workspace import materialise, get_checkpoint_dir, temporary_workspace
from tests.support import NAN, at, cell, make_df, collect_sorted, write_tables


def snapshot_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def inject_rename_failure(monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(Location, "move_to", fail)


@pytest.fixture
def cube(spark, tmp_path):
    """A cube with three files for one run (the last truncated and duplicated) and one for another."""
    rows = [
        cell(file_id, "m", at(), h, float(file_id))
        for file_id in (1, 2)
        for h in (30, 60)
    ]
    rows += [*[cell(3, "m", at(), 30, NAN)] * 2, cell(4, "m", at(30), 30, 4.0)]
    return Inputs(spark, write_tables(tmp_path / "in", run_cells=rows)).cube()


def test_interrupted_load_resumes_without_rewriting_files(
    spark, cube, tmp_path, monkeypatch
):
    path = tmp_path / "cube"

    def open_cube():
        return IncrementalCube(spark, str(path))

    assert open_cube().load(cube, instalments=2, stop_after=1) == 1
    assert collect_sorted(open_cube().files(), "file_id") == [(1,), (2,)]
    initial_mtimes = snapshot_mtimes(path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rename_failure(patch)
        open_cube().load(cube)
    cube.write.parquet(str(path / "_staging-of-a-killed-job/draft/cells"))
    assert open_cube().read().count() == 4

    assert open_cube().load(cube, instalments=2) == 2
    assert collect_sorted(open_cube().read()) == collect_sorted(cube.distinct())
    final_mtimes = snapshot_mtimes(path)
    assert initial_mtimes.items() < final_mtimes.items()
    assert open_cube().load(cube) == 0
    assert snapshot_mtimes(path) == final_mtimes


@pytest.mark.parametrize("order", list(permutations([[1], [2, 4], [3]]))[::2])
def test_reruns_replace_whole_runs_in_any_order(spark, cube, tmp_path, order):
    stored_cube = IncrementalCube(spark, str(tmp_path / "cube"))
    for file_ids in order:
        stored_cube.merge(cube.filter(col("file_id").isin(file_ids)))
    assert collect_sorted(stored_cube.read_latest(), "file_id", "hindcast") == [
        (3, None),
        (4, 4.0),
    ]
    assert collect_sorted(stored_cube.latest_files(), "file_id", "replaced_files") == [
        (3, 2),
        (4, 0),
    ]

    merged_mtimes = snapshot_mtimes(tmp_path / "cube")
    stored_cube.merge(cube)
    assert snapshot_mtimes(tmp_path / "cube") == merged_mtimes


def make_max_value_table(spark, folder) -> ChangeTable:
    def get_max_per_time(df):
        return df.groupBy("time").agg(F.max("value").alias("value"))

    schema = make_schema(time=TIME, value=DOUBLE)
    return ChangeTable(spark, str(folder), schema, get_max_per_time, to_date("time"))


def values(spark, *rows):
    return make_df(spark, "time timestamp_ntz, value double", list(rows))


def test_upsert_is_atomic_and_writes_only_updated_rows(spark, tmp_path, monkeypatch):
    march = at(day="2022-03-01")
    april = at(day="2022-04-01")
    table = make_max_value_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.upsert(values(spark, (march, 1.0), (april, 1.0)))
    initial_mtimes = snapshot_mtimes(tmp_path)
    table.upsert(values(spark, (april, 2.0)))
    assert initial_mtimes.items() < snapshot_mtimes(tmp_path).items()
    assert len(list(tmp_path.rglob("day=2022-03-01"))) == 1

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rename_failure(patch)
        table.upsert(values(spark, (march, 9.0)))
    assert collect_sorted(table.read()) == [(march, 1.0), (april, 2.0)]
    assert collect_sorted(table.read(["2022-04-01", "2022-05-01"])) == [(april, 2.0)]


def test_compaction_preserves_rows_and_deletes_only_own_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_table, "FOLDERS_PER_COMPACTION", 2)
    make_max_value_table(spark, tmp_path).upsert(values(spark, (at(), 9.0)))
    reopened_table = make_max_value_table(spark, tmp_path)
    for update in range(2, 6):
        reopened_table.upsert(
            values(spark, (at(), float(update)), (at(30), float(update)))
        )

    assert collect_sorted(make_max_value_table(spark, tmp_path).read()) == [
        (at(), 9),
        (at(30), 5),
    ]
    update_ranges = sorted(
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.iterdir()
    )
    assert update_ranges == [(1, 1), (1, 4), (5, 5)]


def test_workspace_uses_checkpoint_dir_and_deletes_only_own_tables(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialise(spark.range(3))
    with temporary_workspace(spark):
        temp_file = Location(spark, materialise(spark.range(3)).inputFiles()[0])
        assert checkpoint_dir.contains(temp_file)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
