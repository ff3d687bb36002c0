"""Read and write CSV in the library's standard format, partitioned by series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from sunledger.functions.columns import partition_salt
from sunledger.operators.ranges import assign_balanced_ranges
from sunledger.schemas import STRING, TIME, make_schema
from sunledger.session import shuffle_partitions

LEAST_ROWS_PER_TASK = 10_000

_FORMAT = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss'+00:00'",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _string_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if field.name in keys and field.dataType == STRING
    ]


def encode_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """URL-encode string keys to ASCII, so they are valid directory names on any executor."""
    return rows.withColumns({key: url_encode(key) for key in _string_keys(rows, keys)})


def decode_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reverse ``encode_keys``, restoring empty partition values that Spark reads back as null."""
    return rows.withColumns(
        {key: url_decode(coalesce(key, lit(""))) for key in _string_keys(rows, keys)}
    )


def sort_forecasts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sort each series for writing, using balanced range partitions even if the series are skewed.

    ``counts`` gives the ``row_count`` of every series at each value of the first ``order`` column.
    Without it, the input is evaluated an extra time to sample the range boundaries.
    """
    sort_columns = [*keys, *[col(name).asc_nulls_last() for name in order]]
    if counts is None:
        return rows.orderBy(*sort_columns, partition_salt())
    num_partitions = shuffle_partitions(rows.sparkSession)
    with_ranges, num_partitions = assign_balanced_ranges(
        rows, counts, keys, order, num_partitions, LEAST_ROWS_PER_TASK
    )
    return (
        with_ranges.repartitionById(num_partitions, "range_no")
        .drop("range_no")
        .sortWithinPartitions(sort_columns)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    order: Sequence[str] = (),
    compression: str = "none",
    counts: DataFrame | None = None,
    append: bool = False,
) -> None:
    """Write CSV partitioned by ``keys``. Part files, read in name order, are sorted by ``order``.

    Every part file has a header, and timestamps include their UTC offset. For ``counts``, see
    ``sort_forecasts``. Fails if the path exists, unless ``append`` is set to add partitions to it.
    """
    rows = encode_keys(rows, keys)
    if order:
        rows = sort_forecasts(rows, keys, order, counts and encode_keys(counts, keys))
    writer = rows.write.mode("append" if append else "error").partitionBy(*keys)
    writer.options(**_FORMAT, compression=compression).csv(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Scan files in this library's CSV format. Fails on a mismatched header or malformed record."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    timestamp_columns = [field.name for field in schema if field.dataType == TIME]
    data_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        timestamp_columns, STRING
    )
    df = (
        spark.read.schema(make_schema(**data_types))
        .options(**_FORMAT, **strict_options, **options)
        .csv(path)
    )
    return df.withColumns(
        {name: _parse_timestamp(col(name)) for name in timestamp_columns}
    )


def _parse_timestamp(text: Column) -> Column:
    """Parse a ``write_csv`` timestamp. A cast is much faster than the reader's pattern parsing."""
    timestamp = when(
        text.endswith("+00:00"), text.substr(1, 19).try_cast("timestamp_ntz")
    )
    parse_error = raise_error(concat(lit("malformed time: "), text))
    return coalesce(timestamp, when(text.isNotNull(), parse_error))


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``write_csv``. ``schema`` must include the partition keys."""
    return decode_keys(scan_csv(spark, path, schema), keys).select(*schema.names)
