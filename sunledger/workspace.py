"""Shared storage for intermediate results.

Checkpoints and scratch tables both truncate lineage by writing to ``spark.checkpoint.dir``, so
intermediate results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from sunledger.files import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_OPEN_FILES = 64

# Directories of the active ``temporary_workspace`` contexts, innermost last.
_temporary_folders: list[str] = []
# Estimated size in bytes of each DataFrame returned by ``checkpoint_with_size``.
_checkpoint_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initialising it if needed. It is optional only in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sunledger-")
    if current_dir is None or not Location(spark, checkpoint_dir).contains(
        Location(spark, current_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables to a temporary directory that is deleted on exit.

    Outside this context, scratch tables are retained because a lazy DataFrame may still read them.
    """
    with Location(spark, get_checkpoint_dir(spark)).scratch() as temp_dir:
        _temporary_folders.append(temp_dir.uri)
        try:
            yield
        finally:
            _temporary_folders.pop()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active workspace or the checkpoint directory."""
    parent = _temporary_folders[-1] if _temporary_folders else get_checkpoint_dir(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a new Parquet table partitioned by a low-cardinality column.

    Concurrent file writers avoid the default per-task sort. Spark has no write option for this, so
    the session config is set for the duration of the write, unless it is already set.
    """
    conf = df.sparkSession.conf
    with ExitStack() as cleanup:
        if conf.get(MAX_OPEN_FILES_CONF, None) is None:
            conf.set(MAX_OPEN_FILES_CONF, _MAX_OPEN_FILES)
            cleanup.callback(conf.unset, MAX_OPEN_FILES_CONF)
        df.write.parquet(path, partitionBy=partition_column)


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as a scratch table that supports pruning and filter pushdown."""
    return save_table(df, new_scratch_path(df.sparkSession, "scratch"))


def checkpoint_summary(summary: DataFrame) -> DataFrame:
    """Materialise a summary as a reliable checkpoint, which is cheaper than a table for small data."""
    get_checkpoint_dir(summary.sparkSession)
    # Re-alias the columns so Spark can distinguish them from those of the source DataFrame.
    return summary.toDF(*summary.columns).checkpoint()


def checkpoint_with_size(summary: DataFrame) -> DataFrame:
    """Checkpoint a summary and record its size in one pass. No-op on this function's own results."""
    if summary in _checkpoint_sizes:
        return summary
    observation = Observation()
    row_size_sql = " + ".join(map(_value_size_sql, summary.schema))
    checkpointed = checkpoint_summary(
        summary.observe(observation, expr(f"coalesce(sum({row_size_sql}), 0) AS bytes"))
    )
    _checkpoint_sizes[checkpointed] = observation.get["bytes"]
    return checkpointed


def get_checkpoint_bytes(summary: DataFrame) -> int:
    """Return the estimated in-memory size of a DataFrame returned by ``checkpoint_with_size``."""
    return _checkpoint_sizes[summary]


def _value_size_sql(field: StructField) -> str:
    quoted_name = f"`{field.name.replace('`', '``')}`"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({quoted_name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(string({quoted_name})), 0)"
