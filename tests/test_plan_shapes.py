"""Physical plan tests for column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest

from sunledger.operators import blend, hourly, wide
from sunledger.operators.cube import select_region_quantiles
from sunledger.plans import auditing, cubes, delivering, evaluating, observing
from sunledger.plans.inputs import Inputs
from sunledger.schemas import BACKTEST, CREATED, DAY_AHEAD, INTRADAY, SERIES
from tests.support import assert_same_rows, plan_of, recorded_plans, sample_data_dir


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_national_blend_scans_cube_once_with_filter_pushdown(spark):
    quantiles_df = select_region_quantiles(Inputs(spark, sample_data_dir()).cube())
    plan = plan_of(blend.pair_cube_models(quantiles_df, DAY_AHEAD, INTRADAY, BACKTEST))
    assert [
        count_plan_nodes(plan, name) for name in ("Scan", "Exchange", "SortAggregate")
    ] == [1, 1, 0]
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(gsp_id,0)", "In(output_label", "In(model")
    )


def test_scoring_pushes_down_cutoff_and_uses_broadcast_join(spark):
    plan = plan_of(evaluating.compare_models_since(spark, sample_data_dir()))
    assert "GreaterThanOrEqual(end_datetime_utc,2022-01-01" in plan
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "SortMergeJoin"),
    ) == (1, 0)


def test_rows_per_year_prunes_unused_columns(spark):
    (schema,) = re.findall(
        "ReadSchema: .*", plan_of(auditing.rows_per_year(spark, sample_data_dir()))
    )
    assert re.findall(r"(\w+):\w", schema) == [*SERIES, CREATED]


@pytest.mark.parametrize(("split_bytes", "shuffles"), [("128m", 1), ("256b", 0)])
def test_melt_repartitions_only_when_input_has_too_few_partitions(
    spark, split_bytes, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    wide_df = Inputs(session, sample_data_dir()).table("wide_lines")
    assert (
        count_plan_nodes(plan_of(wide.melt_wide(wide_df, SERIES)), "Exchange")
        == shuffles
    )


def test_interpolation_reuses_horizon_assembly_partitioning(spark):
    shards_df = hourly.identify_shards(
        Inputs(spark, sample_data_dir()).table("shard_rows")
    )
    assembled_df = hourly.assemble_horizons(shards_df, BACKTEST)
    interpolated_df = hourly.interpolate_half_hour(assembled_df, BACKTEST)
    assert (
        count_plan_nodes(plan_of(interpolated_df), "Exchange")
        == count_plan_nodes(plan_of(assembled_df), "Exchange")
        == 2
    )


def collect_parquet_scans(job, *args) -> list[tuple[str, str]]:
    """Run a job and return the location and read schema of each Parquet scan in its writes and result."""
    with recorded_plans() as plans:
        plans.append(plan_of(job(*args)))
    return re.findall(
        r"Location: (.*)\n(?:.*Filters: .*\n)*ReadSchema: (.*)", "".join(plans)
    )


def test_both_gap_detection_levels_share_one_scan(spark):
    assert (
        len(collect_parquet_scans(auditing.gap_histogram, spark, sample_data_dir()))
        == 1
    )


def test_consistency_reports_share_scans(spark):
    assert (
        len(
            collect_parquet_scans(
                auditing.delivery_consistency_report, spark, sample_data_dir()
            )
        )
        == 3
    )


def test_region_grid_build_and_read_back_use_four_scans(spark):
    assert (
        len(
            collect_parquet_scans(observing.build_region_grid, spark, sample_data_dir())
        )
        == 4
    )


def test_region_grid_shuffles_readings_once(spark):
    with recorded_plans() as plans:
        observing.build_region_grid(spark, sample_data_dir())
    (readings_plan,) = [plan for plan in plans if "region_readings" in plan]
    (gap_fill_plan,) = [
        plan for plan in plans if "next_time" in plan and "Generate" in plan
    ]
    assert count_plan_nodes(readings_plan, "Exchange") == 1
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", gap_fill_plan)
    assert exchange_inputs and not any(
        "datetime_gmt" in columns for columns in exchange_inputs
    )


def test_append_reads_values_once_without_range_partitioning(spark):
    with recorded_plans() as plans:
        delivering.append_delivery_batches(spark, sample_data_dir())
    scan_plans = [plan for plan in plans if "deliveries.parquet" in plan]
    assert ["generation_mw" in plan for plan in scan_plans] == [False, True]
    assert count_plan_nodes(
        scan_plans[1], "Exchange"
    ) == 1 and "rangepartitioning" not in "".join(plans)


def test_bucketed_scoring_tables_join_without_shuffle_across_sessions(
    spark, harsh_spark, tmp_path
):
    bucketed_dir = tmp_path / "it's stored"
    with recorded_plans() as plans:
        evaluating.store_scoring_tables(
            spark, sample_data_dir(), bucketed_dir, buckets=5
        )
    assert [count_plan_nodes(plan, "Exchange") for plan in plans] == [1, 1]
    assert (
        len(list(bucketed_dir.rglob("part-*"))) == 10 and not spark.catalog.listTables()
    )

    plan = plan_of(Inputs(harsh_spark, bucketed_dir).regional_errors())
    node_counts = [
        count_plan_nodes(plan, name)
        for name in ("SortMergeJoin", "Exchange", "BroadcastExchange")
    ]
    assert node_counts == [1, 0, 0]
    expected = evaluating.regional_error_by_horizon(spark, sample_data_dir()).toArrow()
    for input_dirs in (bucketed_dir, f"{bucketed_dir},{sample_data_dir()}"):
        actual_df = evaluating.regional_error_by_horizon(harsh_spark, input_dirs)
        assert_same_rows(actual_df.toArrow(), expected)
    with pytest.raises(FileExistsError):
        evaluating.store_scoring_tables(spark, sample_data_dir(), bucketed_dir)


@pytest.mark.parametrize("job", [cubes.resume_cube_compile, cubes.upsert_rerun_files])
def test_cube_load_reads_values_twice_and_rerun_reads_only_file_keys(
    spark, tmp_path, job
):
    def collect_input_schemas() -> list[str]:
        scans = collect_parquet_scans(job, spark, sample_data_dir(), tmp_path)
        return [schema for location, schema in scans if "run_cells" in location]

    assert sum("hindcast" in schema for schema in collect_input_schemas()) == 2
    (rerun_schema,) = collect_input_schemas()
    assert re.findall(r"(\w+):\w", rerun_schema) == [
        "file_id",
        *SERIES,
        "init_time_utc",
    ]
