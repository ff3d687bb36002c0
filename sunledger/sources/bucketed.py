"""Bucketed, sorted Parquet tables. Tables with the same bucketing join without a shuffle.

Spark normally stores the bucket spec in its catalog. Here it is stored in the table directory, and
a catalog entry exists only while the table is being written or opened. No metastore is needed.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sunledger.files import Location

_BUCKET_SPEC_FILE = "_buckets.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its data files are kept."""
    name = f"sunledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    buckets: int,
    settle: Callable[[DataFrame], DataFrame],
) -> None:
    """Write ``settle(rows)`` as one sorted file per bucket. Fails if the path already exists.

    If ``settle`` groups by all the columns in ``by``, it reuses the bucketing shuffle.
    """
    location = Location(rows.sparkSession, path)
    if location.exists():
        raise FileExistsError(location.uri)
    resolved = settle(rows.repartition(buckets, *by))
    with _temporary_table_name(rows.sparkSession) as name:
        writer = resolved.write.bucketBy(buckets, *by).sortBy(*by)
        writer.saveAsTable(name, "parquet", path=location.uri)
    spec = {"columns": resolved.schema.toDDL(), "by": list(by), "buckets": buckets}
    (location / _BUCKET_SPEC_FILE).write_text(json.dumps(spec))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in this or any other session."""
    location = Location(spark, path)
    if not (location / _BUCKET_SPEC_FILE).exists():
        raise FileNotFoundError(f"{location.uri} was not written to its end")
    spec = json.loads((location / _BUCKET_SPEC_FILE).read_text())
    bucket_columns = ", ".join(spec["by"])
    escaped_uri = location.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({spec['columns']}) USING parquet CLUSTERED BY ({bucket_columns}) "
            f"SORTED BY ({bucket_columns}) INTO {spec['buckets']} BUCKETS LOCATION '{escaped_uri}'"
        )
        return spark.table(name)
