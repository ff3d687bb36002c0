"""Regional grids stored as Parquet, partitioned by month, with state for incremental builds.

A grid directory contains ``grid.parquet``, its source readings in ``valid_readings.parquet`` and
the state of each region and month in ``grid_state.parquet``. Each later build writes the same three
tables under ``extensions/<build>/``, with cells and readings only for the region-months it changed.
The latest state maps each region-month to the build that contains it. A build is committed once
its ``grid_span.json`` exists.
"""

import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from sunledger.files import Location
from sunledger.operators.grid import REGION_MONTH
from sunledger.operators.joins import join_summary, stack
from sunledger.schemas import GRID, READINGS, STRING, TIME, make_schema
from sunledger.workspace import save_partitioned

CELLS = "grid.parquet"
VALID_READINGS = "valid_readings.parquet"
STATES = "grid_state.parquet"

_TIME_RANGE_FILE = "grid_span.json"
_SCHEMAS = {
    CELLS: StructType([*GRID, *make_schema(status=STRING, year_month=STRING)]),
    VALID_READINGS: StructType(
        [
            *READINGS,
            *make_schema(repeated=BooleanType(), next_time=TIME, year_month=STRING),
        ]
    ),
}


class GridTimeRange(NamedTuple):
    """Timestamp strings for the first and last reading (if any) and the grid's start and end."""

    first: str | None
    last: str | None
    start: str
    end: str


class StoredGrid:
    """A snapshot of a grid directory's committed builds. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        all_builds = [0, *sorted(map(int, (self._root / "extensions").names()))]
        self.builds = [
            build
            for build in all_builds
            if (self._folder(build) / _TIME_RANGE_FILE).exists()
        ]
        self.next_build = all_builds[-1] + 1 if self.builds else 0

    def _folder(self, build: int) -> Location:
        return self._root / f"extensions/{build}" if build else self._root

    def span(self) -> GridTimeRange:
        """Return the time range of the latest build."""
        return GridTimeRange(
            **json.loads((self._folder(self.builds[-1]) / _TIME_RANGE_FILE).read_text())
        )

    def states(self) -> DataFrame:
        """Read the grid's ``build_month_states`` rows, each with the ``build`` that has its data."""
        return self._spark.read.parquet((self._folder(self.builds[-1]) / STATES).uri)

    def read(
        self, table: str = CELLS, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current cells or valid readings, optionally limited to ``months`` (``yyyy-MM``)."""
        build_dfs = [
            self._scan(table, build).withColumn("build", lit(build))
            for build in self.builds
        ]
        month_filter = lit(True) if months is None else col("year_month").isin(*months)
        df = stack(*build_dfs).filter(month_filter)
        join_keys = [*REGION_MONTH, "build"]
        if len(build_dfs) > 1:
            df = join_summary(
                df,
                self.states().filter(month_filter).select(*join_keys),
                join_keys,
                "left_semi",
            )
        return df.select(*_SCHEMAS[table].names)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write cells or valid readings for the next build, and return them read back from storage."""
        path = (self._folder(self.next_build) / table).uri
        save_partitioned(df.select(*_SCHEMAS[table].names), path, "year_month")
        return self._scan(table, self.next_build)

    def write_states(self, states: DataFrame) -> None:
        """Write the state table for the next build."""
        states.write.parquet((self._folder(self.next_build) / STATES).uri)

    def finish(self, time_range: GridTimeRange) -> "StoredGrid":
        """Commit the next build and return a new snapshot of the grid."""
        (self._folder(self.next_build) / _TIME_RANGE_FILE).write_text(
            json.dumps(time_range._asdict())
        )
        return StoredGrid(self._spark, self._root.uri)

    def _scan(self, table: str, build: int) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            (self._folder(build) / table).uri
        )
