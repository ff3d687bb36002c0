"""General helpers for columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, spark_partition_id

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def partition_salt() -> Column:
    """Return the input partition id, a trailing shuffle key that can spread even identical rows.

    Unlike a random salt, it sends a row to the same partition when its task is retried.
    """
    return spark_partition_id()
