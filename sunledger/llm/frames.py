"""Small DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns of the same names."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def clean_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating a costly ``expr`` once per row however often it is used."""
    return transform(array(expr), lambda value: func(value))[0]


def skewed_join(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to an aggregate with one row per non-null key.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the join
    itself. Wrapping the join key in an array stops Spark from reusing the aggregate's partitioning.
    """
    summary_key = unique_column_name(df, f"summary_{key}")
    renamed = summary.withColumnRenamed(key, summary_key)
    return df.join(renamed, array(key) == array(summary_key), how).drop(summary_key)
