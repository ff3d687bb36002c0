"""Tests that the number of rows each task groups or sorts stays bounded as the input grows."""

import re

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sunledger.catalogue import JOBS
from sunledger.operators import cube, grid, lineage, series_profile, timing
from sunledger.schemas import CREATED, INPUT_TABLES, SERIES
from sunledger.shares import ROWS_PER_TASK_SETTING, repartition_by_row_count
from sunledger.streaming import live_tables
from sunledger.workspace import MAX_OPEN_FILES_CONF
from tests import support
from tests.support import at, make_df, plan_of, collect_sorted

ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def session(spark):
    small_partition_session = spark.newSession()
    small_partition_session.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    return small_partition_session


def table(session, name: str, rows: list[tuple]):
    return make_df(session, INPUT_TABLES[name].toDDL(), rows)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(("shares", "tasks"), [(200, 200), (1600, 200), (8000, 1000)])
def test_partition_count_grows_once_partition_size_limit_is_reached(
    session, shares, tasks
):
    repartitioned_df = repartition_by_row_count(
        session.range(1), "id", row_count=shares * ROWS_PER_TASK
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(id#\w+, (\d+)\)", plan_of(repartitioned_df)
    )
    assert int(num_partitions) == max(tasks, session.sparkContext.defaultParallelism)


def test_latest_forecasts_are_selected_in_bounded_partitions(session):
    rows = [
        support.delivered("m", at(30 * run), 30, float(run))
        for run in range(20 * ROWS_PER_TASK)
    ]
    latest_df = timing.latest_forecasts(table(session, "deliveries", rows), SERIES, [0])
    assert max_partition_rows(latest_df) < 2 * ROWS_PER_TASK
    assert collect_sorted(latest_df, "generation_mw") == [
        (run,) for run in range(20 * ROWS_PER_TASK)
    ]


def test_cells_are_deduplicated_in_bounded_partitions_keyed_by_run(session):
    rows = [
        support.cell(file_id, "m", at(30 * run), horizon, value)
        for run in range(5 * ROWS_PER_TASK)
        for file_id, horizon, value in [
            (1, 30, 1.0),
            (1, 60, None),
            (2, 30, 2.0),
            (2, 60, 2.0),
        ]
    ]
    deduplicated_df = cube.settle_cells(
        cube.derive_horizon_mins(table(session, "run_cells", rows))
    )
    assert max_partition_rows(deduplicated_df) < ROWS_PER_TASK
    (partitioning,) = re.findall("hashpartitioning.*", plan_of(deduplicated_df))
    assert "horizon_mins" not in partitioning and "output_label" not in partitioning
    assert collect_sorted(deduplicated_df, "horizon_mins", "hindcast") == sorted(
        [(30, 1), (60, 2)] * 5 * ROWS_PER_TASK
    )


def test_changed_runs_are_repartitioned_for_row_comparison(session):
    rows = [
        support.delivered(
            "m", at(30 * run), horizon, float(version * (horizon == 30)), version
        )
        for run in range(ROWS_PER_TASK)
        for horizon in (30, 60)
        for version in (1, 2)
    ]
    versions_df = table(session, "deliveries", rows).withColumnRenamed(
        "batch_no", "publication"
    )
    checksums_df = lineage.row_checksums(versions_df, ["publication", CREATED])
    diff_df = lineage.compare_runs(
        make_df(session, "a int, b int", [(1, 2)]), versions_df, checksums_df
    )
    (shuffle,) = re.findall("hashpartitioning.*end_datetime_utc.*", plan_of(diff_df))
    assert "REPARTITION_BY_NUM" in shuffle
    assert (
        collect_sorted(diff_df, "change", "rows_lost", "rows_added")
        == [("changed", 1, 1)] * ROWS_PER_TASK
    )


def revised_readings(session):
    """Return readings for many regions, each with a value of 1 later revised to 2."""
    rows = [
        support.reading_row(
            at(30 * period), float(revision), region, updated=at(900 * revision)
        )
        for region in range(5 * ROWS_PER_TASK)
        for period in range(2)
        for revision in (1, 2)
    ]
    return table(session, "region_readings", rows)


def test_live_readings_are_deduplicated_in_bounded_partitions(session, tmp_path):
    readings = live_tables.LiveReadings(session, str(tmp_path))
    readings.absorb(revised_readings(session))
    assert len(list(tmp_path.rglob("part-*"))) >= 20
    assert max_partition_rows(readings.read()) < 2 * ROWS_PER_TASK
    assert (
        collect_sorted(readings.read(), "generation_mw") == [(2,)] * 10 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "sizes",
    [[9] * 2 * ROWS_PER_TASK, [20 * ROWS_PER_TASK + 1]],
    ids=["many", "one long"],
)
def test_approximate_quartiles_are_computed_in_bounded_partitions(
    session, monkeypatch, sizes
):
    rows = [
        support.reading_row(at(30 * period), float(period), region, capacity=50.0)
        for region, size in enumerate(sizes)
        for period in range(size)
    ]
    single_partition_df = table(session, "region_readings", rows).coalesce(1)
    original_agg = GroupedData.agg
    percentile_inputs = []

    def spy_agg(grouped, *exprs):
        if "percentile_approx" in str(exprs):
            percentile_inputs.append(grouped._df)
        return original_agg(grouped, *exprs)

    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    stats_df = series_profile.describe_series(single_partition_df, ["gsp_id"])
    assert [max_partition_rows(df) < 3 * ROWS_PER_TASK for df in percentile_inputs] == [
        True
    ]
    assert collect_sorted(
        stats_df, "gsp_id", "measure_name", "n", "q25", "q50", "q75"
    ) == [
        (
            region,
            measure,
            size,
            *[factor * (size - 1) * quantile for quantile in (0.25, 0.5, 0.75)],
        )
        for region, size in enumerate(sizes)
        for measure, factor in [("capacity_utilisation", 2), ("generation_mw", 1)]
    ]


def test_daily_errors_deduplicate_and_join_with_one_shuffle_per_side(session, tmp_path):
    periods = range(30, 30 * (ROWS_PER_TASK + 1), 30)
    folder = support.write_tables(
        tmp_path,
        run_cells=[
            support.cell(file_id, "m", at(), end, 3.0 * file_id)
            for end in periods
            for file_id in (1, 2)
        ],
        region_readings=[
            support.reading_row(at(end), 1.0, region)
            for end in periods
            for region in (0, 1)
        ],
    )
    with support.recorded_plans() as plans:
        scores_df = JOBS["stream_regional_daily_error"](session, folder)
    assert collect_sorted(scores_df, "n", "mbe") == [(5, 2), (47, 2), (48, 2)]
    (scoring_plan,) = [plan for plan in plans if "error_mw" in plan]
    assert (
        len(re.findall(r"\) Exchange\nInput.*(?:datetime_gmt|observed)", scoring_plan))
        == 2
    )


def test_grid_readings_are_sorted_in_bounded_partitions(session):
    valid_df = grid.valid_readings(revised_readings(session))
    assert max_partition_rows(valid_df) < ROWS_PER_TASK
    assert (
        collect_sorted(valid_df, "generation_mw", "repeated")
        == [(2, False)] * 10 * ROWS_PER_TASK
    )


def test_grid_write_allows_one_open_file_per_month(spark, tmp_path, monkeypatch):
    writer_cls = type(spark.range(0).write)
    open_file_limits = []
    original_parquet = writer_cls.parquet

    def spy_parquet(self, path, **options):
        if "partitionBy" in options:
            open_file_limits.append(int(spark.conf.get(MAX_OPEN_FILES_CONF)))
        original_parquet(self, path, **options)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    folder = support.write_tables(tmp_path, region_readings=[support.reading_row(at())])
    assert JOBS["build_region_grid"](spark, folder).count() == 1
    assert len(open_file_limits) == 2 and min(open_file_limits) >= 12
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
