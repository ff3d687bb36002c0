"""Upserts into plain Parquet, for clusters without a table format."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.sources.tables import read_folders

# Compact once this many directories each cover the same number of updates.
FOLDERS_PER_COMPACTION = 8


class _ChangeRange(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"changes-{self.first:08d}-{self.last:08d}"


class ChangeTable:
    """A merge-on-read table: updates are appended as changes and resolved at read time.

    ``settle`` reduces all versions of a row to the current one. It must be commutative, associative
    and idempotent, which makes it safe to replay an update.

    Each update atomically writes only its own rows to a new directory. Compaction limits the number
    of directories, rewriting a row once per eightfold increase in updates. It deletes compacted
    directories written by this instance; those from earlier runs are kept but ignored. If ``day``
    is set, rows are partitioned by that date so that individual days can be read. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        settle: Callable[[DataFrame], DataFrame],
        day: Column | None = None,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._settle = settle
        self._day = day
        self._written_here: dict[_ChangeRange, Location] = {}

    @property
    def updates(self) -> int:
        """The number of committed updates."""
        return max((span.last for span in self._spans()), default=0)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current version of each row, optionally limited to ``days`` (``yyyy-MM-dd``)."""
        return self._settle(self.changes(days))

    def changes(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all stored row versions, for callers that filter them before resolving."""
        return self._scan(self._spans(), days)

    def upsert(self, df: DataFrame) -> None:
        """Append new rows and new versions of existing rows."""
        update_id = self.updates + 1
        self._write(_ChangeRange(update_id, update_id), df)
        while spans := self._due_for_compaction():
            self._write(_ChangeRange(spans[0].first, spans[-1].last), self._scan(spans))
            for span in self._written_here.keys() & spans:
                self._written_here.pop(span).remove()

    def _spans(self) -> list[_ChangeRange]:
        """Return the change ranges not superseded by compaction, oldest first."""
        stored = [
            _ChangeRange(*map(int, name.split("-")[1:])) for name in self._root.names()
        ]
        active: list[_ChangeRange] = []
        for span in sorted(stored, key=lambda span: (span.first, -span.last)):
            if not active or span.last > active[-1].last:
                active.append(span)
        return active

    def _due_for_compaction(self) -> list[_ChangeRange]:
        spans = self._spans()
        for width in sorted({span.last - span.first for span in spans}):
            candidates = [span for span in spans if span.last - span.first == width]
            if len(candidates) >= FOLDERS_PER_COMPACTION:
                return candidates[:FOLDERS_PER_COMPACTION]
        return []

    def _scan(
        self, spans: list[_ChangeRange], days: Collection[str] | None = None
    ) -> DataFrame:
        folders = [self._root / span.name for span in spans]
        paths = [folder.uri for folder in folders]
        if days is not None:
            partitions = {f"day={day}" for day in days}
            paths = [
                f"{folder.uri}/{name}"
                for folder in folders
                for name in partitions & set(folder.names())
            ]
        return read_folders(self._spark, paths, self._schema)

    def _write(self, span: _ChangeRange, df: DataFrame) -> None:
        resolved = self._settle(df).select(*self._schema.names)
        writer = resolved.write
        if self._day is not None:
            by_day = resolved.withColumn("day", self._day).hint("rebalance", "day")
            writer = by_day.write.partitionBy("day")
        folder = self._root / span.name
        with folder.staged() as staging_dir:
            writer.parquet(staging_dir.uri)
        self._written_here[span] = folder
