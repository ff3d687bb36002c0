"""Read and write CSV files with differing schemas as DataFrames of numbered lines."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    format_string,
    monotonically_increasing_id,
    row_number,
    year,
)
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.functions.headers import INIT_HEADER
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.text_tables import header_lines
from sunledger.operators.wide import WideText
from sunledger.schemas import LONG, STRING, make_schema
from sunledger.session import shuffle_partitions
from sunledger.sources.csv_files import decode_keys, encode_keys
from sunledger.sources.tables import empty_table
from sunledger.workspace import materialise

LINES_PER_PART = 20_000

# Lines are already CSV-formatted, so these options make the CSV writer emit them unquoted.
# It is used instead of the text writer to get the .csv file extension.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\x1f",
    "comment": "\x1f",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def number_lines(
    text_df: DataFrame, keys: Sequence[str], add_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign zero-based line numbers within each logical file of a text scan.

    A file may be split across tasks and may consist of several part files. Parts are ordered by
    name and their repeated headers are dropped. To avoid shuffling the lines, each block's first
    line number is derived from per-block line counts. ``add_keys`` adds the file's ``keys`` to
    the blocks, based on their ``uri`` or the scan's partition columns.
    """
    lines = materialise(
        text_df.withColumns(
            {
                "uri": col("_metadata.file_path"),
                "offset": col("_metadata.file_block_start"),
                "row_id": monotonically_increasing_id(),
            }
        )
    )
    block_counts = lines.groupBy(lines.drop("value", "row_id").columns).agg(
        F.min("row_id").alias("row_id"), count("*").alias("lines")
    )
    file_window = Window.partitionBy(*keys).orderBy("uri", "offset")
    repeated_header = (
        (col("offset") == 0) & (row_number().over(file_window) > 1)
    ).cast("int")
    blocks = (
        add_keys(block_counts)
        .withColumn("skipped", repeated_header)
        .withColumn("lines", col("lines") - col("skipped"))
        .select(
            *keys,
            "uri",
            "offset",
            (col("row_id") + col("skipped")).alias("first_id"),
            (F.sum("lines").over(file_window) - col("lines")).alias("first_line"),
        )
    )
    line_no = col("first_line") + col("row_id") - col("first_id")
    return (
        join_summary(
            lines.select("uri", "offset", "row_id", "value"), blocks, ["uri", "offset"]
        )
        .filter(col("row_id") >= col("first_id"))
        .select(*keys, line_no.alias("line_no"), col("value").alias("line_text"))
    )


def _write_parts(
    headers: DataFrame,
    body: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    path: str,
    compression: str,
) -> None:
    """Write one file per ``part`` in ``headers``, with the header followed by its ``body`` lines.

    The partition count is fixed because Spark would coalesce by size, ignoring per-file overhead.
    """
    (
        encode_keys(stack(headers, body), keys)
        .withColumn("part", format_string("%04d", "part"))
        .repartition(shuffle_partitions(body.sparkSession), *keys, "part")
        .sortWithinPartitions(*keys, "part", col(sort_col).asc_nulls_first())
        .select(*keys, "part", "line_text")
        .write.partitionBy(*keys, "part")
        .options(**_VERBATIM_CSV_OPTIONS, compression=compression)
        .csv(path)
    )


def write_wide_csv(
    wide_text: WideText, path: str, keys: Sequence[str] = (), compression: str = "none"
) -> None:
    """Write each series sorted by init time and partitioned by year, with a header in each part."""
    headers = wide_text.headers.select(
        *keys, "line_text", explode("years").alias("part")
    )
    runs = wide_text.runs.withColumn("part", year("init_time"))
    _write_parts(headers, runs, keys, "init_time", path, compression)


def write_lines(
    lines: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each file's lines in order, split into part files that each include the header."""
    partitioned = lines.withColumn("part", floor(col("line_no") / lines_per_part))
    parts = partitioned.select(*keys, "part").distinct()
    headers = join_summary(parts, header_lines(lines), keys)
    _write_parts(
        headers, partitioned.filter(col("line_no") > 0), keys, "line_no", path, "none"
    )


def _read_parts(
    spark: SparkSession,
    path: str,
    keys: StructType,
    to_lines: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    key_types = {key.name: key.dataType for key in keys}
    if not Location(spark, path).names():
        return empty_table(
            spark, make_schema(**key_types, line_no=LONG, line_text=STRING)
        )
    return to_lines(
        spark.read.schema(make_schema(value=STRING, **key_types, part=LONG)).text(path)
    )


def read_lines(spark: SparkSession, path: str, keys: StructType) -> DataFrame:
    """Read the output of ``write_lines`` as a DataFrame of numbered lines."""
    add_keys = partial(decode_keys, keys=keys.names)
    return _read_parts(
        spark, path, keys, lambda df: number_lines(df, keys.names, add_keys)
    )


def read_wide_lines(spark: SparkSession, path: str, keys: StructType) -> DataFrame:
    """Read the output of ``write_wide_csv`` without the cost of numbering the lines.

    Headers are detected by their prefix and get ``line_no`` 0. All other lines get 1.
    """
    is_run = ~col("value").startswith(INIT_HEADER)
    columns = [
        *keys.names,
        is_run.cast("long").alias("line_no"),
        col("value").alias("line_text"),
    ]
    return _read_parts(
        spark, path, keys, lambda df: decode_keys(df, keys.names).select(*columns)
    )
