"""Spark session setup and job execution helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a later stage could have reused the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Forecast tables compress to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Many jobs and micro-batches have identical stages, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session also works, but is slower."""
    builder = SparkSession.builder.appName("sunledger").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Intended for data that is small to read but expensive to unpack. Large inputs are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so their final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_by_value(function: Callable) -> Callable:
    """Register the module of ``function`` to be pickled by value, including its helpers.

    Executors then need NumPy, pandas and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
