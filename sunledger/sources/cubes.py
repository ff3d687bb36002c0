"""Forecast cubes stored as Parquet, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from sunledger.functions.columns import partition_salt
from sunledger.functions.times import year_month
from sunledger.schemas import CUBE, STRING

_SORT_COLUMNS = ("init_time", "backtest_id", "model", "gsp_id")
_STORED_SCHEMA = StructType([*CUBE.fields, StructField("year_month", STRING)])


def write_cube(cube: DataFrame, path: str) -> None:
    """Write a cube sorted by init time.

    Range partitioning also uses the other sort columns, so a skewed month or init time is split
    across tasks. The sort order also enables Parquet data skipping for filters on run and region.
    """
    (
        cube.select(*CUBE.names)
        .repartitionByRange(*_SORT_COLUMNS, partition_salt())
        .withColumn("year_month", year_month("init_time"))
        .sortWithinPartitions("year_month", *_SORT_COLUMNS)
        .write.partitionBy("year_month")
        .parquet(path)
    )


def read_cube(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Read a stored cube with its ``year_month`` column, optionally pruned to one ``month``."""
    cube = spark.read.schema(_STORED_SCHEMA).parquet(path).select(*_STORED_SCHEMA.names)
    return cube if month is None else cube.filter(col("year_month") == month)
