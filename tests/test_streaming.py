"""Tests for file-source streams: late data, restarts and mid-batch failures."""

import random
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sunledger.schemas import INPUT_TABLES
from sunledger.sources.change_table import ChangeTable
from sunledger.streaming import jobs
from sunledger.streaming.feeds import SourceChangedError
from sunledger.streaming.live_tables import LiveGaps
from tests.support import (
    NAN,
    arrow_table,
    at,
    cell,
    delivered,
    make_df,
    reading_row,
    recorded_plans,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in an input table's folder."""
    file_numbers = count()

    def write_file(table_name, *rows):
        folder = tmp_path / "in" / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(INPUT_TABLES[table_name], rows),
            folder / f"{next(file_numbers)}.parquet",
        )

    return write_file


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a job on fixed input and output paths and collects the given columns."""
    return lambda job, *columns: collect_sorted(
        job(spark, tmp_path / "in", tmp_path / "out"), *columns
    )


def fail_after_updates(monkeypatch, num_upserts):
    """Fail the stream after ``num_upserts`` upserts are written, before the micro-batch commits."""
    original_upsert = ChangeTable.upsert
    call_counter = count(1)

    def upsert_then_fail(*args):
        original_upsert(*args)
        if next(call_counter) == num_upserts:
            raise OSError("made-up failure")

    monkeypatch.setattr(ChangeTable, "upsert", upsert_then_fail)


def test_keeps_non_null_value_from_earliest_file_regardless_of_arrival_order(
    land, catch_up
):
    land("run_cells", cell(5, "m", at(), 30, 50.0), cell(5, "m", at(), 60, NAN))
    assert catch_up(jobs.stream_runs_to_cube, "missing_cells", "hindcast_sum") == [
        (1, 50)
    ]
    land("run_cells", cell(1, "m", at(), 30, None), cell(9, "m", at(), 60, 9.0))
    land("run_cells", cell(2, "m", at(), 30, 20.0), cell(9, "m", at(), 30, 90.0))
    assert catch_up(jobs.stream_runs_to_cube, "missing_cells", "hindcast_sum") == [
        (0, 29)
    ]


def test_stored_forecast_is_blended_when_other_model_arrives(land, catch_up):
    def make_forecast_row(run_id, model, minute, value):
        return (run_id, 1, model, at(minute), 450, value, None, None)

    land(
        "model_forecasts",
        make_forecast_row(5, "day_ahead", 0, 200.0),
        make_forecast_row(6, "intraday", 30, 10.0),
    )
    assert catch_up(jobs.stream_blend_runs, "pred", "has_intraday") == [(200, False)]
    land(
        "model_forecasts",
        make_forecast_row(7, "intraday", 0, 100.0),
        make_forecast_row(8, "day_ahead", 30, 20.0),
    )
    assert catch_up(jobs.stream_blend_runs, "pred", "has_intraday") == [
        (15, True),
        (150, True),
    ]


def test_late_arriving_older_revision_is_ignored(land, catch_up):
    land("region_readings", reading_row(at(), NAN, updated=at(900)))
    assert catch_up(jobs.stream_reading_upserts, "generation_mw") == [(None,)]
    land("region_readings", reading_row(at(), 5.0, updated=at(5)))
    assert catch_up(jobs.stream_reading_upserts, "generation_mw") == [(None,)]


def test_late_runs_split_and_close_gaps(land, catch_up, monkeypatch):
    land("run_cells", cell(1, "m", at(0), 30, None), cell(2, "m", at(120), 30, None))
    assert catch_up(jobs.stream_init_gaps, "init_time", "missing_runs") == [(at(0), 3)]

    land("run_cells", cell(3, "m", at(60), 30, None))
    fail_after_updates(monkeypatch, 1)
    with pytest.raises(StreamingQueryException):
        catch_up(jobs.stream_init_gaps)
    assert catch_up(jobs.stream_init_gaps, "init_time", "missing_runs") == [
        (at(0), 1),
        (at(60), 1),
    ]

    land("run_cells", cell(4, "m", at(30), 30, None), cell(5, "m", at(90), 30, None))
    assert catch_up(jobs.stream_init_gaps) == []


def test_gap_state_is_stored_as_intervals_and_not_scanned_per_batch(spark, tmp_path):
    gaps = LiveGaps(spark, str(tmp_path))

    def ingest_runs(minutes):
        rows = [(1, "m", at(minute)) for minute in minutes]
        gaps.absorb(
            make_df(
                spark, "backtest_id long, model string, init_time timestamp_ntz", rows
            )
        )

    four_weeks = range(0, 28 * 1440, 30)
    rng = random.Random(1)
    late_batches = [rng.sample(range(-9000, 300, 15), 40) for _ in range(8)]
    ingest_runs(four_weeks)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 5
    with recorded_plans() as plans:
        ingest_runs(late_batches[0])
    assert len(plans) == 1 and "Scan parquet" not in plans[0]

    for minutes in late_batches:
        ingest_runs(minutes)
    init_minutes = sorted(
        {*four_weeks, *(minute for minutes in late_batches for minute in minutes)}
    )
    expected = [
        (at(start), at(end))
        for start, end in pairwise(init_minutes)
        if end - start > 30
    ]
    assert collect_sorted(gaps.read(), "init_time", "next_init_time") == expected


def test_replayed_batch_is_not_double_counted(land, catch_up, tmp_path, monkeypatch):
    rows = [delivered("a", at(30 * run), 30, 10.0 + run) for run in range(6)]
    readings = [reading_row(at(30 * period), 10.0) for period in range(7)]
    write_tables(tmp_path / "in", national_readings=readings)
    for offset in range(jobs.BATCHES):
        land("deliveries", *rows[offset :: jobs.BATCHES] * 2)

    fail_after_updates(monkeypatch, 2)
    with pytest.raises(StreamingQueryException):
        catch_up(jobs.stream_error_by_horizon)

    assert catch_up(jobs.stream_error_by_horizon, "n", "mae") == [(12, 2.5)]
    assert catch_up(jobs.stream_error_by_horizon, "n", "mae") == [(12, 2.5)]
    assert len(list((tmp_path / "out/scores").glob("changes-*"))) == jobs.BATCHES + 1


def test_revisions_update_daily_errors_and_retract_stale_values(land, catch_up):
    tomorrow = 1440 + 30
    land("run_cells", cell(5, "m", at(), 30, 10.0), cell(5, "m", at(), tomorrow, 10.0))
    land("region_readings")
    assert catch_up(jobs.stream_regional_daily_error) == []

    land("region_readings", reading_row(at(30), 8.0), reading_row(at(tomorrow), 7.0))
    assert catch_up(jobs.stream_regional_daily_error, "mbe") == [(2,), (3,)]

    land("region_readings", reading_row(at(30), None, updated=at(9000)))
    land("run_cells", cell(1, "m", at(), tomorrow, 1.0))
    assert catch_up(jobs.stream_regional_daily_error, "n", "mbe") == [(1, -6)]


def test_late_reading_does_not_scan_or_rewrite_other_day_partitions(
    land, catch_up, tmp_path
):
    land("run_cells", *[cell(1, "m", at(), 30 + 1440 * day, 10.0) for day in range(3)])
    land(
        "region_readings", *[reading_row(at(30 + 1440 * day), 9.0) for day in range(3)]
    )
    assert catch_up(jobs.stream_regional_daily_error, "mbe") == [(1,), (1,), (1,)]
    tables_dir = tmp_path / "out/daily_errors"
    existing_files = set(tables_dir.rglob("*.parquet"))
    other_day_files = list(tables_dir.rglob("day=*-0[13]/*.parquet"))
    assert len(other_day_files) == 4
    for file in other_day_files:
        file.write_bytes(b"made unreadable for the test")

    land("region_readings", reading_row(at(30 + 1440), 5.0, updated=at(9000)))
    assert catch_up(jobs.stream_regional_daily_error, "mbe") == [(1,), (1,), (5,)]
    new_files = set(tables_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2


def test_single_file_source_streams_and_raises_once_modified(catch_up, tmp_path):
    write_tables(
        tmp_path / "in", region_readings=[reading_row(at(), 1.0)], national_readings=[]
    )
    for _ in range(2):
        assert catch_up(jobs.stream_reading_upserts, "generation_mw") == [(1,)]
    write_tables(
        tmp_path / "in",
        region_readings=[reading_row(at(), 1.0), reading_row(at(30), 2.0)],
    )
    with pytest.raises(SourceChangedError, match="region_readings.parquet"):
        catch_up(jobs.stream_reading_upserts)


def test_modified_file_in_source_folder_raises(land, catch_up, tmp_path):
    land("region_readings", reading_row(at(), 1.0))
    catch_up(jobs.stream_reading_upserts)
    (tmp_path / "in/region_readings.parquet/0.parquet").touch()
    with pytest.raises(SourceChangedError):
        catch_up(jobs.stream_reading_upserts)


def test_stream_reads_all_input_folders(spark, land, tmp_path):
    land("region_readings", reading_row(at(), 1.0))
    other_folder = write_tables(
        tmp_path / "other", region_readings=[reading_row(at(30), 2.0)]
    )
    result_df = jobs.stream_reading_upserts(spark, f"{tmp_path / 'in'},{other_folder}")
    assert collect_sorted(result_df, "generation_mw") == [(1,), (2,)]
