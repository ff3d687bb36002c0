"""Tests that incremental grid updates match a full rebuild and write only what has changed."""

import random
from itertools import count

import pytest

from sunledger.plans.inputs import Inputs
from sunledger.plans.observing import build_region_grid
from sunledger.sources.grids import StoredGrid
from sunledger.sql_statements import sql_statements
from tests.support import (
    assert_same_rows,
    at,
    fail,
    reading_row,
    collect_sorted,
    run_sql,
    write_tables,
    get_file_mtimes,
)

START = at(-60, "2022-02-01")
FEBRUARY = at(0, "2022-02-10")
MARCH = at(90)
HISTORY = [
    reading_row(time, 1.0, region)
    for region in (1, 2)
    for time in (START, FEBRUARY, at(-30))
]


@pytest.fixture
def take_in(spark, tmp_path):
    """Return a function that ingests readings and checks the grid against a full SQL rebuild."""
    run_ids, ingested_rows = count(), []

    def ingest_and_verify(new_rows, replayed_rows=(), session=spark):
        run_id = next(run_ids)
        input_dir = write_tables(
            tmp_path / f"in{run_id}", region_readings=[*replayed_rows, *new_rows]
        )
        grid_df = build_region_grid(session, input_dir, tmp_path / "out")
        ingested_rows.extend(new_rows)
        history_dir = write_tables(
            tmp_path / f"all{run_id}", region_readings=ingested_rows
        )
        assert_same_rows(
            grid_df.toArrow(),
            run_sql(history_dir, sql_statements()["build_region_grid"]),
        )

    return ingest_and_verify


def months_written(spark, extension_dir) -> list[tuple]:
    cells_df = spark.read.schema("gsp_id long, year_month string").parquet(
        f"{extension_dir}/grid.parquet"
    )
    return collect_sorted(cells_df.distinct())


def test_adding_a_month_writes_only_that_month(spark, take_in, tmp_path):
    take_in(HISTORY)
    mtimes_before = get_file_mtimes(tmp_path / "out")

    take_in([reading_row(MARCH, 5.0, 1)])
    take_in([], replayed_rows=HISTORY)

    assert months_written(spark, tmp_path / "out/extensions/1") == [
        (1, "2022-03"),
        (2, "2022-03"),
    ]
    assert months_written(spark, tmp_path / "out/extensions/2") == []
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "out").items()
    assert Inputs(spark, tmp_path / "out").grid().count() == 2 * (2 + 28 * 48 + 4)


def test_revision_rewrites_its_month_and_forward_filled_months(
    spark, take_in, tmp_path
):
    take_in([*HISTORY, reading_row(MARCH, 5.0, 1)])
    take_in([reading_row(START, None, 2, updated=MARCH)])
    assert months_written(spark, tmp_path / "out/extensions/1") == [
        (2, "2022-01"),
        (2, "2022-02"),
    ]


def test_new_region_or_status_change_rewrites_only_that_region(
    spark, take_in, tmp_path
):
    take_in(HISTORY)
    take_in([reading_row(FEBRUARY, 7.0, 3), *[reading_row(at(-90), 7.0, 2)] * 2])
    region_months = months_written(spark, tmp_path / "out/extensions/1")
    assert region_months == [
        (region, month) for region in (2, 3) for month in ("2022-01", "2022-02")
    ]


def test_handles_out_of_order_readings_including_before_grid_start(
    harsh_spark, take_in
):
    rng = random.Random(3)
    minutes = [-30, 0, 30] * 4 + rng.sample(range(0, 130_000, 10), 12)
    revisions = {
        (rng.choice(minutes), rng.randrange(8), rng.randrange(3)) for _ in range(90)
    }
    rows = [
        reading_row(
            at(minute), rng.choice([None, 1.0, 2.0, 3.0]), region, updated=at(revision)
        )
        for minute, region, revision in sorted(
            revisions, key=lambda key: (key[0] < 0, hash(key))
        )
    ]
    take_in([])
    for batch in (rows[:25], rows[25:50], rows[50:]):
        take_in(batch, session=harsh_spark)


def test_interrupted_extension_is_not_committed(spark, take_in, tmp_path, monkeypatch):
    take_in(HISTORY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredGrid, "finish", fail)
        take_in([reading_row(MARCH, 9.0, 2)])
    assert Inputs(spark, tmp_path / "out").grid().count() == 2 * (2 + 28 * 48)
    take_in([reading_row(MARCH, 5.0, 1)])


def test_grids_from_multiple_directories_are_unioned_only_if_disjoint(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", region_readings=HISTORY)
    for name, start, end in [("early", 0, 30), ("late", 60, 90), ("middle", 30, 60)]:
        build_region_grid(
            spark, input_dir, tmp_path / name, start=at(start), end=at(end)
        )
    assert Inputs(spark, f"{tmp_path}/early,{tmp_path}/late").grid().count() == 8
    with pytest.raises(ValueError, match="several input folders have a grid"):
        Inputs(spark, f"{tmp_path}/early,{tmp_path}/middle").grid()
