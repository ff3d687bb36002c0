"""Read Parquet input tables and validate them against their expected schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType, TimestampType

from sunledger.functions.numbers import nan_to_null
from sunledger.functions.times import to_utc_ntz
from sunledger.schemas import DOUBLE, INPUT_TABLES

# (stored, expected) type pairs that can be converted without loss.
_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("float", "double"),
    ("array<float>", "array<double>"),
    ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _TYPE_WIDENINGS
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, cast to its types and replace NaN with null."""

    def cast_column(field: StructField) -> Column:
        if df.schema[field.name].dataType == TimestampType():
            return to_utc_ntz(field.name)
        column = col(field.name).cast(field.dataType)
        return nan_to_null(column) if field.dataType == DOUBLE else column

    return df.select(*[cast_column(field).alias(field.name) for field in schema])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files under zero or more folders into one DataFrame."""
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES``, failing fast if its schema is incompatible."""
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    check_schema(df.schema, INPUT_TABLES[name], path)
    return conform_to_schema(df, INPUT_TABLES[name])
