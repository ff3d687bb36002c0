"""Shared fixtures: Spark sessions and a helper for running jobs on small inputs."""

import pytest

from sunledger.operators.joins import BROADCAST_SETTING
from sunledger.session import build_session
from tests.support import collect_sorted, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny plans, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session in a DST time zone, with broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(BROADCAST_SETTING, "0")
    return session


@pytest.fixture
def worked(spark, tmp_path):
    """Provide a function that writes input tables and returns a job runner.

    The runner returns the job's sorted output rows, with floats rounded to nine decimal places.
    """

    def run_job(job, *columns, **options):
        rows = collect_sorted(job(spark, str(tmp_path / "in"), **options), *columns)
        return [
            tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    def write_inputs(**tables):
        write_tables(tmp_path / "in", **tables)
        return run_job

    return write_inputs
