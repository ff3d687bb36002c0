"""Tests for auditing published directories. File corruption is simulated."""

import gzip
import shutil

from sunledger.plans.delivering import publish_versioned_deliveries
from sunledger.plans.verifying import compare_published_releases
from sunledger.plans.versioning import audit_publications
from sunledger.schemas import CREATED, END
from tests.support import (
    at,
    read_csv_rows,
    delivered,
    reading_row,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)

MINUTES_PER_DAY = 1440


def make_published_name(version: str, start_day: int, end_day: int) -> str:
    dates = f"start_date={at(start_day * MINUTES_PER_DAY).date()}__end_date={at(end_day * MINUTES_PER_DAY).date()}"
    return f"forecast_v={version}__model_name_1=n__model_version_1=1__{dates}"


def write_external_file(
    root_dir, name: str, values_by_day: dict[int, float], suffix: str = ".csv"
) -> None:
    """Write a CSV for model ``m`` with one row per given day, simulating an external writer."""
    path = root_dir / "published/backtest_id=1/model=m" / f"{name}{suffix}"
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        f"{at(day * MINUTES_PER_DAY)},{at(day * MINUTES_PER_DAY + 30)},{value}"
        for day, value in values_by_day.items()
    ]
    content = "\n".join([f"{CREATED},{END},generation_mw", *lines]).encode()
    path.write_bytes(gzip.compress(content) if suffix.endswith(".gz") else content)


def test_audit_assigns_lineage_state_to_every_file(spark, tmp_path):
    store_dir = tmp_path / "store"
    for end_day in range(3):
        write_external_file(
            store_dir,
            make_published_name("1", 0, end_day),
            dict.fromkeys(range(end_day + 1), 11),
        )
    write_external_file(store_dir, make_published_name("2", 0, 1), {0: 21, 1: 22})
    write_external_file(store_dir, make_published_name("2", 1, 2), {1: 29, 2: 23})
    write_external_file(store_dir, make_published_name("3", 0, 5), {0: 31}, ".csv.gz")
    write_external_file(store_dir, make_published_name("3", 0, 5), {0: 39})
    write_external_file(store_dir, make_published_name("4", 0, 0), {})

    audit_df = audit_publications(spark, store_dir, tmp_path / "audit")

    assert collect_sorted(
        audit_df, "name", "state", "held_by", "row_count", "inits", "dates_agree"
    ) == [
        (
            make_published_name("1", 0, 0),
            "superseded",
            make_published_name("1", 0, 2),
            1,
            1,
            True,
        ),
        (
            make_published_name("1", 0, 1),
            "superseded",
            make_published_name("1", 0, 2),
            2,
            2,
            True,
        ),
        (make_published_name("1", 0, 2), "current", None, 3, 3, True),
        (make_published_name("2", 0, 1), "conflicting", None, 2, 2, True),
        (make_published_name("2", 1, 2), "conflicting", None, 2, 2, True),
        (make_published_name("3", 0, 5), "current", None, 1, 1, False),
        (make_published_name("3", 0, 5), "stale", None, None, None, None),
        (make_published_name("4", 0, 0), "current", None, 0, 0, False),
    ]
    assert (
        len(
            read_csv_rows(tmp_path / "audit/reports/publications_that_need_attention")[
                1:
            ]
        )
        == 5
    )


def test_damaged_or_unfinished_publication_is_reported_and_does_not_supersede(
    spark, tmp_path
):
    rows = [
        delivered(m, at(day * MINUTES_PER_DAY), 30, 1.0, min(day, 2))
        for m in "abc"
        for day in (1, 2, 3)
    ]
    releases = [(model, "1", "n", "1", None, None) for model in "abc"]
    input_dir = write_tables(tmp_path / "in", deliveries=rows, model_releases=releases)
    publish_versioned_deliveries(
        spark, input_dir, tmp_path / "out", every_batch=True, rows_per_part=2
    )

    def select_files_to_omit(directory: str, names: list[str]) -> list[str]:
        prefix_by_partition = {
            "model=a/batch_no=2": "part-000001",
            "model=b/batch_no=2": "_complete",
        }
        prefixes = tuple(
            prefix
            for partition, prefix in prefix_by_partition.items()
            if partition in directory
        )
        return [name for name in names if name.startswith(prefixes)]

    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=select_files_to_omit)
    mtimes_before = get_file_mtimes(tmp_path / "copy")

    audit_df = audit_publications(spark, tmp_path / "copy")

    assert collect_sorted(audit_df, "model", "batch_no", "state", "row_count") == [
        ("a", 1, "current", 1),
        ("a", 2, "damaged", None),
        ("b", 1, "current", 1),
        ("b", 2, "unfinished", None),
        ("c", 1, "superseded", 1),
        ("c", 2, "current", 3),
    ]
    assert get_file_mtimes(tmp_path / "copy") == mtimes_before


def test_release_comparison_reports_excluded_files(spark, tmp_path):
    write_external_file(tmp_path / "old", make_published_name("1", 0, 0), {0: 11})
    write_external_file(
        tmp_path / "new", make_published_name("1", 0, 1), {0: 11, 1: 12}
    )
    observed_dir = write_tables(
        tmp_path / "observed", national_readings=[reading_row(at(30), 10.0)]
    )
    input_dirs = f"{tmp_path / 'old'},{tmp_path / 'new'},{observed_dir}"

    scores_df = compare_published_releases(spark, input_dirs, tmp_path / "scores")

    assert collect_sorted(scores_df, "model", "inits") == [("m", 2)]
    (excluded_row,) = read_csv_rows(tmp_path / "scores/reports/files_left_out")[1:]
    excluded_path = f"model=m/{make_published_name('1', 0, 0)}.csv"
    assert excluded_row == [
        "1",
        "m",
        "0",
        excluded_path,
        "superseded",
        make_published_name("1", 0, 1),
    ]
