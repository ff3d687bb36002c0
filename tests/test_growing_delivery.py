"""Tests for appending batches to a stored delivery."""

from itertools import count

import pytest

from sunledger.files import Location
from sunledger.plans.auditing import rows_per_year
from sunledger.plans.delivering import append_delivery_batches
from sunledger.sources import growing_delivery
from tests.support import (
    at,
    read_csv_rows,
    delivered,
    fail,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)

FIRST_BATCH = [delivered("a", at(60), 30, 2.0), delivered("a", at(120), 30, 3.0)]
SECOND_BATCH = [delivered("a", at(180), 30, 4.0, batch=2)]


@pytest.fixture
def append(spark, tmp_path):
    run_ids = count()

    def run_append(rows):
        input_dir = write_tables(tmp_path / f"in{next(run_ids)}", deliveries=rows)
        return append_delivery_batches(spark, input_dir, tmp_path / "out")

    return run_append


def values(delivery_df) -> list[float]:
    return [value for (value,) in collect_sorted(delivery_df, "generation_mw")]


def test_append_writes_only_new_batch_without_reading_existing_part_files(
    spark, append, tmp_path
):
    append(FIRST_BATCH)
    (part_file,) = (tmp_path / "out/delivery").rglob("part-*")
    original_bytes = part_file.read_bytes()
    # Deliberately corrupt the file so that any read of the delivered rows would fail.
    part_file.write_bytes(b"not gzip")
    mtimes_before = get_file_mtimes(tmp_path / "out/delivery")

    append(SECOND_BATCH)
    append([delivered("a", at(0), 30, 1.0, batch=3)])

    mtimes_after = get_file_mtimes(tmp_path / "out/delivery")
    assert mtimes_before.items() < mtimes_after.items() and len(mtimes_after) == 3
    part_file.write_bytes(original_bytes)
    assert [
        float(line[-1]) for line in read_csv_rows(tmp_path / "out/delivery")[1:]
    ] == [1, 2, 3, 4]
    assert collect_sorted(rows_per_year(spark, tmp_path / "out")) == [(1, "a", 2022, 4)]


def test_already_delivered_init_time_rejects_only_affected_series(append, tmp_path):
    append([*FIRST_BATCH, delivered("b", at(60), 30, 20.0)])
    conflicting_row = delivered("a", at(120), 60, 9.0, batch=2)
    result_df = append(
        [*SECOND_BATCH, conflicting_row, delivered("b", at(120), 30, 30.0, batch=2)]
    )
    assert values(result_df) == [2, 3, 20, 30]
    rejected_rows = read_csv_rows(
        tmp_path / "out/attempts/1/reports/series_refused_for_delivered_inits"
    )
    assert rejected_rows[1:] == [["1", "a", f"{at(120)}+00:00", "2", "1"]]


def test_previously_appended_batches_are_skipped(append, tmp_path):
    null_time_rows = [(1, "b", 1, *[None] * 6, 20.0)]
    append(FIRST_BATCH + null_time_rows)
    backfill_rows = [delivered("a", at(90), 30, 2.5, batch=2)]
    assert values(append(FIRST_BATCH + null_time_rows + backfill_rows)) == [
        2,
        2.5,
        3,
        20,
    ]
    reports_dir = tmp_path / "out/attempts/1/reports"
    assert sorted(read_csv_rows(reports_dir / "batches_appended_before")[1:]) == [
        list("1a1"),
        list("1b1"),
    ]
    assert read_csv_rows(reports_dir / "series_whose_parts_overlap_in_time")[1][:2] == [
        "1",
        "a",
    ]


def test_resubmitted_batch_with_changed_values_is_rejected(append, tmp_path):
    append(FIRST_BATCH)
    assert values(
        append([FIRST_BATCH[0], delivered("a", at(120), 30, 99.0), *SECOND_BATCH])
    ) == [2, 3]
    reports_dir = tmp_path / "out/attempts/1/reports"
    assert len(read_csv_rows(reports_dir / "series_refused_for_delivered_inits")) == 3
    assert read_csv_rows(reports_dir / "batches_appended_before")[1:] == []


@pytest.mark.parametrize("step", [(growing_delivery, "write_csv"), (Location, "touch")])
def test_interrupted_append_is_not_committed_and_can_be_retried(
    spark, append, tmp_path, monkeypatch, step
):
    append(FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, lambda *_, **__: fail())
        append(SECOND_BATCH)
    assert collect_sorted(rows_per_year(spark, tmp_path / "out")) == [(1, "a", 2022, 2)]
    assert values(append(SECOND_BATCH)) == [2, 3, 4]
    assert len(read_csv_rows(tmp_path / "out/delivery")) == 4


def test_empty_input_returns_empty_delivery(append):
    assert values(append([])) == []


def test_append_fails_if_existing_delivery_has_no_index(append, tmp_path):
    (tmp_path / "out/delivery/backtest_id=1").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no index"):
        append(FIRST_BATCH)
