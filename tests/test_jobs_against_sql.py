"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from sunledger.catalogue import JOBS
from sunledger.sql_statements import sql_statements
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    plan_of,
    recorded_plans,
    run_sql,
    sample_data_dir,
)

STATEMENTS = sql_statements()
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def settings(spark, harsh_spark, tmp_path_factory):
    return {
        "sample": (spark, sample_data_dir()),
        "awkward": (
            harsh_spark,
            write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        ),
    }


@pytest.fixture(scope="module")
def inner_plans():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, settings, inner_plans):
    """Run the selected jobs concurrently ahead of their tests, as one small job underutilises Spark."""

    def run_job(job_name, dataset):
        result_df = JOBS[job_name](*settings[dataset])
        return plan_of(result_df), result_df.toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == "test_job_matches_its_statement"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


def test_every_statement_has_a_registered_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_matches_its_statement(settings, results, name, data):
    expected = run_sql(settings[data][1], STATEMENTS[name])
    assert expected.num_rows > 0
    plan, actual = results[name, data].result()
    assert_same_rows(actual, expected)
    assert not UNSCALABLE_OPERATORS.search(plan)


def test_intermediate_plans_have_no_unscalable_operators(results, inner_plans):
    wait(results.values())
    assert not [plan for plan in inner_plans if UNSCALABLE_OPERATORS.search(plan)]
