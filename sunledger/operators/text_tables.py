"""Parse lines from CSV files with different schemas into typed rows.

Spark's CSV reader applies one schema to all files in a scan. Here each file is parsed using its
own header instead. Input DataFrames contain the file's ``keys``, ``line_no`` and ``line_text``.
Line 0 is the header, and fields are comma-separated and unquoted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from sunledger.functions.numbers import to_number
from sunledger.functions.times import to_utc
from sunledger.operators.joins import join_summary
from sunledger.schemas import DELIVERY, DOUBLE, TIME
from sunledger.session import ensure_parallelism

_PARSERS = {TIME: to_utc, DOUBLE: to_number}


def split_fields() -> Column:
    """Split ``line_text`` into fields, preserving empty ones."""
    return split("line_text", ",")


def header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file that has one."""
    return lines.filter(col("line_no") == 0)


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header."""
    return lines.filter((col("line_no") > 0) & (col("line_text") != ""))


def select_fields(lines: DataFrame) -> DataFrame:
    """Add a ``texts`` array of the fields at the indices in ``places``, null if out of range."""
    # Use a generator so the split is not inlined into the lambda and re-evaluated for every field.
    split_df = lines.withColumn("texts", explode(array(split_fields())))
    return split_df.withColumn(
        "texts", transform("places", lambda index: get("texts", index))
    )


def parse_by_header(
    lines: DataFrame, headers: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Parse the files listed in ``headers``, resolving columns by name.

    Duplicate column names resolve to the first occurrence. Missing columns and unparseable fields
    are null; ``unreadable_fields`` counts the non-empty fields that failed to parse.
    """
    indices = [
        array_position(split_fields(), name).cast("int") - 1 for name in schema.names
    ]
    layouts = headers.select(*keys, array(*indices).alias("places"))
    raw_fields = col("texts")
    parsed_columns = [
        _PARSERS[field.dataType](raw_fields[index]).alias(field.name)
        for index, field in enumerate(schema)
    ]
    non_empty_count = array_size(F.filter(raw_fields, lambda text: text != ""))
    parsed_count = sum(col(name).isNotNull().cast("int") for name in schema.names)
    return (
        select_fields(
            join_summary(
                ensure_parallelism(data_lines(lines), *keys, "line_no"), layouts, keys
            )
        )
        .select(
            *keys,
            "line_no",
            *parsed_columns,
            non_empty_count.alias("unreadable_fields")
        )
        .withColumn("unreadable_fields", col("unreadable_fields") - parsed_count)
    )


def parse_model_set(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse delivery rows from files named ``<model>.csv.gz`` or ``<model>.csv``.

    If a model has both, the uncompressed file is treated as stale. Other files are ignored.
    """
    file_name = col("file_name")
    model = regexp_replace(file_name, r"\.csv(\.gz)?\z", "").alias("model")
    header = when(col("line_no") == 0, col("line_text")).alias("line_text")
    selected_headers = (
        lines.filter(file_name.endswith(".csv") | file_name.endswith(".csv.gz"))
        .select(*keys, file_name, header)
        .distinct()
        .groupBy(*keys, model)
        .agg(F.max(struct("file_name", "line_text")).alias("file"))
        .select(*keys, "file.*")
        .filter(col("line_text").isNotNull())
    )
    return parse_by_header(
        lines, selected_headers, [*keys, "file_name"], DELIVERY
    ).select(*keys, model, "file_name", "line_no", *DELIVERY.names, "unreadable_fields")


def unreadable_field_counts(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total lines, lines with parse errors and unparseable fields per file."""
    return parsed.groupBy(*keys).agg(
        count("*").alias("lines"),
        count_if(col("unreadable_fields") > 0).alias("faulty_lines"),
        F.sum("unreadable_fields").alias("unreadable_fields"),
    )
