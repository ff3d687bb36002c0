"""Tests for publishing from Spark tasks and exporting publications. Failures and corruption are simulated."""

import gzip
import random
import shutil

import pandas as pd
import pytest
from pyspark.errors import PythonException

from sunledger.files import Location
from sunledger.plans.delivering import publish_versioned_deliveries
from sunledger.plans.inputs import Inputs
from sunledger.plans.versioning import hand_over_deliveries
from sunledger.schemas import CREATED, DELIVERY_COLUMNS, END
from sunledger.sources import task_files
from sunledger.sources.published import PublicationError
from sunledger.sources.task_files import (
    STORE_CONF_PREFIX,
    TaskFolder,
    resolve_task_folder,
)
from tests.support import (
    NAN,
    at,
    read_csv_rows,
    delivered,
    fail,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)

RELEASES = [("a", "1", "m", "1", None, None), ("b.csv/ü", "2", "m", "1", None, None)]
NAME = "forecast_v=1__model_name_1=m__model_version_1=1__start_date=2022-03-01__end_date=2022-03-01"
FILE = f"backtest_id=1/model=a/{NAME}.csv.gz"
ROWS = [
    delivered("a", at(30 * (n // 2)), 30 + 30 * (n % 2), float(n)) for n in range(12)
]


def mount_folder(spark, local_dir) -> str:
    """Mount a local directory in ViewFS and return its bucket-style URI."""
    bucket = f"bucket{abs(hash(local_dir))}"
    mount_key = f"fs.viewfs.mounttable.{bucket}.link./{local_dir.name}"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, local_dir.as_uri())
    return f"viewfs://{bucket}/{local_dir.name}"


@pytest.fixture(params=["disk", "bucket"])
def store(request, spark, tmp_path, monkeypatch) -> str:
    """Return the test directory as a local path or a simulated object store without rename support."""
    if request.param == "disk":
        return str(tmp_path)
    spark.conf.set(f"{STORE_CONF_PREFIX}viewfs", tmp_path.parent.as_uri())
    monkeypatch.setattr(Location, "move_to", fail)
    return mount_folder(spark, tmp_path)


@pytest.fixture
def publish(spark, tmp_path):
    def publish_rows(rows, output_dir, **options):
        input_dir = write_tables(
            tmp_path / "in", deliveries=rows, model_releases=RELEASES
        )
        return collect_sorted(
            publish_versioned_deliveries(spark, input_dir, output_dir, **options),
            "row_count",
        )

    return publish_rows


def read_published_values(spark, directory) -> list[float]:
    rows = collect_sorted(Inputs(spark, directory).table("deliveries"), "generation_mw")
    return [value for (value,) in rows]


def test_interrupted_publication_is_not_visible_until_retry_succeeds(
    spark, publish, store, tmp_path, monkeypatch
):
    output_dir = f"{store}/out"
    original_put = TaskFolder.put
    publish([delivered("b.csv/ü", at(), 30, 99.0)], output_dir)

    def put_with_partial_write(task_folder, path, content):
        if "part-000001" in path:
            original_put(task_folder, path, content[: len(content) // 2])
            raise OSError("made-up failure")
        original_put(task_folder, path, content)

    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="made-up"
    ):
        patch.setattr(TaskFolder, "put", put_with_partial_write)
        publish(ROWS, output_dir, rows_per_part=4)
    assert (tmp_path / "out/published" / FILE).exists() and read_published_values(
        spark, output_dir
    ) == [99]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(task_files, "write_markers", fail)
        publish(ROWS, output_dir, rows_per_part=4)
    assert read_published_values(spark, output_dir) == [99]

    assert publish(ROWS[::-1], output_dir, rows_per_part=4) == [(12,)]
    assert read_published_values(spark, output_dir) == [*range(12), 99]
    parts_dir = tmp_path / "out/published" / FILE
    assert [len(pd.read_csv(part)) for part in parts_dir.glob("part-*")] == [4, 4, 4]
    assert [float(row[-1]) for row in read_csv_rows(parts_dir)[1:]] == list(range(12))


def test_task_folder_resolves_mount_without_store_config(spark, tmp_path):
    task_folder = resolve_task_folder(
        spark.newSession(), Location(spark, mount_folder(spark, tmp_path))
    )
    task_folder.put("a b/c%20d", b"content")
    assert (tmp_path / "a b/c%20d").read_bytes() == b"content"


def test_reading_publication_with_missing_part_raises(spark, publish, tmp_path):
    publish(ROWS, tmp_path / "out", rows_per_part=4)
    ignore_last_part = shutil.ignore_patterns("part-000002*")
    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_last_part)
    with pytest.raises(PublicationError, match="lost a part"):
        read_published_values(spark, tmp_path / "copy")


def test_republish_restores_only_damaged_parts_with_original_part_size(
    spark, publish, tmp_path
):
    publish(ROWS, tmp_path / "out", rows_per_part=4)
    ignore_last_part = shutil.ignore_patterns("part-000002*")
    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_last_part)
    original_dir, damaged_dir = (
        tmp_path / name / "published" / FILE for name in ("out", "copy")
    )
    intact_part, truncated_part = sorted(damaged_dir.glob("part-*"))
    truncated_part.write_bytes(truncated_part.read_bytes()[:40])
    mtimes_before = get_file_mtimes(damaged_dir)

    with pytest.raises(PublicationError, match="other rows"):
        publish(ROWS[:-1], tmp_path / "copy")
    assert get_file_mtimes(damaged_dir) == mtimes_before

    assert publish(ROWS, tmp_path / "copy", rows_per_part=5) == [(12,)]
    assert get_file_mtimes(damaged_dir).keys() == get_file_mtimes(original_dir).keys()
    assert all(
        part.read_bytes() == (damaged_dir / part.name).read_bytes()
        for part in original_dir.iterdir()
    )
    assert (
        get_file_mtimes(damaged_dir)[intact_part.name]
        == mtimes_before[intact_part.name]
    )


def test_interrupted_publication_resumes_with_original_part_size(
    publish, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(task_files, "write_markers", fail)
        publish(ROWS, tmp_path / "out", rows_per_part=4)
    second_backtest_rows = [(2, *row[1:]) for row in ROWS]
    assert publish(ROWS + second_backtest_rows, tmp_path / "out", rows_per_part=6) == [
        (12,),
        (12,),
    ]
    parts_dirs = [
        tmp_path / "out/published" / FILE.replace("1", backtest_id, 1)
        for backtest_id in "12"
    ]
    part_sizes = [
        [len(pd.read_csv(part)) for part in parts_dir.glob("part-*")]
        for parts_dir in parts_dirs
    ]
    assert part_sizes == [[4, 4, 4], [6, 6]]


def test_external_parts_need_no_marker_and_are_not_duplicated(spark, publish, tmp_path):
    parts_dir = tmp_path / "out/published" / FILE
    parts_dir.mkdir(parents=True)
    line = ",".join("" if value is None else str(value) for value in ROWS[0][3:])
    (parts_dir / "part-0.csv").write_text(f"{','.join(DELIVERY_COLUMNS)}\n{line}\n")
    assert publish(ROWS[:1], tmp_path / "out") == [(1,)]
    assert len(list(parts_dir.iterdir())) == 1 and read_published_values(
        spark, tmp_path / "out"
    ) == [0]


def test_export_merges_large_publication_into_one_sorted_file(
    spark, harsh_spark, publish, tmp_path
):
    rng = random.Random(1)
    rows = [
        delivered("a", at(n % 47 * 30), n % 9 * 30, rng.random()) for n in range(45_000)
    ]
    rows += [(1, "a", 1, *[None] * 6, value) for value in (NAN, 1e-7, -1.5e300, None)]
    rows += [(2, *ROWS[0][1:])] * 2
    publish(rows, tmp_path / "out", rows_per_part=10_000)
    mtimes_before = get_file_mtimes(tmp_path / "out")

    exported_df = hand_over_deliveries(
        harsh_spark, tmp_path / "out", tmp_path / "theirs"
    )

    exported_files = [
        path for path in (tmp_path / "theirs").rglob("*") if path.is_file()
    ]
    assert sorted(exported_files) == [
        tmp_path / "theirs" / FILE.replace("1", n, 1) for n in "12"
    ]
    expected = [row[-1] for row in sorted(rows[:45_000])] + [-1.5e300, 1e-7]
    exported_pdf = pd.read_csv(tmp_path / "theirs" / FILE, float_precision="round_trip")
    assert (
        tuple(exported_pdf) == DELIVERY_COLUMNS
        and exported_pdf.generation_mw[:-2].tolist() == expected
    )
    numbered_rows = collect_sorted(
        exported_df.filter("backtest_id = 1"), "line_no", "generation_mw"
    )
    assert numbered_rows == list(enumerate([*expected, None, None], 1))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_export_leaves_no_partial_file_and_is_idempotent(
    spark, publish, store, tmp_path, monkeypatch
):
    def run_export():
        return hand_over_deliveries(spark, f"{store}/out", f"{store}/theirs").count()

    def fail_mid_gzip(chunks):
        yield b"\x1f\x8b"
        raise OSError("made-up failure")

    publish(ROWS, f"{store}/out")
    export_path = tmp_path / "theirs" / FILE
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="made-up"
    ):
        patch.setattr(task_files, "_gzip", fail_mid_gzip)
        run_export()
    assert not list(export_path.parent.iterdir())

    assert run_export() == 12
    original_bytes = export_path.read_bytes()
    mtimes_before = get_file_mtimes(tmp_path / "theirs")
    assert run_export() == 12 and get_file_mtimes(tmp_path / "theirs") == mtimes_before

    export_path.write_bytes(original_bytes[:-10])
    with pytest.raises(EOFError):
        pd.read_csv(export_path)
    assert run_export() == 12 and export_path.read_bytes() == original_bytes


def test_export_rejects_conflicting_sources_and_conflicting_target(spark, tmp_path):
    def write_plain_csv(dir_name, value):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / f"{NAME}.csv").write_text(
            f"generation_mw,{END}\n{value},{at()}\n"
        )
        return tmp_path / dir_name

    source_dir = write_plain_csv("one", 1)
    duplicate_dir = write_plain_csv("same", 1)
    conflicting_dir = write_plain_csv("other", 2)
    exported_df = hand_over_deliveries(
        spark, f"{source_dir},{duplicate_dir}", tmp_path / "theirs"
    )
    assert collect_sorted(exported_df, "published_name", CREATED, END) == [
        (f"{NAME}.csv.gz", None, at())
    ]
    with pytest.raises(PublicationError, match="differs between the folders"):
        hand_over_deliveries(
            spark, f"{source_dir},{conflicting_dir}", tmp_path / "theirs"
        )
    with pytest.raises(PublicationError, match="other rows"):
        hand_over_deliveries(spark, conflicting_dir, tmp_path / "theirs")
    exported_bytes = (tmp_path / f"theirs/backtest_id=0/{NAME}.csv.gz").read_bytes()
    assert gzip.decompress(exported_bytes).endswith(b",1.0\n")
