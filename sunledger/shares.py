"""Shuffle partition sizing based on row count.

Spark sizes tasks by compressed bytes. Readings and forecasts compress to a few bytes per row, so a
single task would otherwise group or sort tens of millions of rows.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.sunledger.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
# Up to this many partitions, Spark streams shuffle output to disk; above it, tasks buffer their input.
_SOFT_MAX_PARTITIONS = 200
# To stay within the soft limit, a partition may grow to this multiple of the target row count.
_MAX_TASK_LOAD_FACTOR = 8


def repartition_by_row_count(
    df: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by a high-cardinality key, using enough partitions to bound the rows per task.

    A later aggregation or window that includes the key needs no further shuffle, and holds one
    partition in memory instead of a whole input split. Triggers a count unless ``row_count``
    provides the number of rows or an upper bound.
    """
    num_partitions = _num_partitions(
        df.sparkSession, df.count() if row_count is None else row_count
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1
        else df.repartition(*keys)
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured target number of rows for one task to group or sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def _num_partitions(spark: SparkSession, row_count: int) -> int:
    target_tasks = row_count / get_rows_per_task(spark)
    if target_tasks <= 1:
        return 1
    parallelism = spark.sparkContext.defaultParallelism
    rounded_tasks = ceil(target_tasks / parallelism) * parallelism
    return max(
        parallelism,
        min(rounded_tasks, _SOFT_MAX_PARTITIONS),
        ceil(target_tasks / _MAX_TASK_LOAD_FACTOR),
    )
