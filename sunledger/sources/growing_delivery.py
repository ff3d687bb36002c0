"""An incremental CSV delivery, appended in batches, with an index of the runs it contains.

``delivery/<series>/since=<first init>-<append>/`` holds the sorted part files that one append added
to a series, so sorting parts by name gives chronological order. ``delivered_inits/<append>/`` lists
that append's runs. Both are committed only once a marker of the same name exists next to that list.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, translate

from sunledger.files import Location
from sunledger.schemas import (
    CREATED,
    DELIVERY,
    DELIVERY_ORDER,
    INT,
    LONG,
    SERIES,
    STRING,
    TIME,
    make_schema,
)
from sunledger.session import run_concurrently
from sunledger.sources.csv_files import read_csv, write_csv
from sunledger.sources.tables import read_folders

log = logging.getLogger(__name__)

INDEX = "delivered_inits"

_COMMIT_MARKER = ".complete"
_PARTITION_TYPES = {"backtest_id": LONG, "model": STRING, "since": STRING}
_RUNS_SCHEMA = make_schema(
    **_PARTITION_TYPES, batch_no=INT, **{CREATED: TIME}, row_count=LONG
)
_ROWS_SCHEMA = make_schema(
    **_PARTITION_TYPES, **{field.name: field.dataType for field in DELIVERY}
)


class IncrementalDelivery:
    """An append-only delivery stored under one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = Location(spark, folder) / "delivery"
        self._index = Location(spark, folder) / INDEX
        if not self._index.exists() and self._files.names():
            raise FileExistsError(
                f"{self._files.uri} has no index; give it as input instead"
            )

    @property
    def appends(self) -> list[str]:
        """The IDs of the committed appends."""
        markers = [
            name for name in self._index.names() if name.endswith(_COMMIT_MARKER)
        ]
        return [name.removesuffix(_COMMIT_MARKER) for name in markers]

    def runs(self) -> DataFrame:
        """Return the ``row_count`` of each committed run, by series, ``since`` and ``batch_no``."""
        return self._runs_of(self.appends)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._rows_of(self.appends)

    def recover(self) -> None:
        """Commit the last append if it was interrupted after all its rows had been written."""
        for last_entry in self._index.names()[-1:]:
            if last_entry.endswith(_COMMIT_MARKER) or not (
                written_count := self._rows_of([last_entry]).count()
            ):
                return
            if (
                written_count
                == self._runs_of([last_entry]).agg(F.sum("row_count")).first()[0]
            ):
                (self._index / f"{last_entry}{_COMMIT_MARKER}").touch()
            else:
                log.warning(
                    "the folders since=*-%s are incomplete and are not read", last_entry
                )

    def append(self, batches: DataFrame, runs: DataFrame) -> None:
        """Append the series in ``batches`` whose ``runs`` passed ``combine.split_disjoint``."""
        append_id = f"{len({name.removesuffix(_COMMIT_MARKER) for name in self._index.names()}) + 1:06d}"
        index_dir = self._index / append_id
        index_entries = runs.withColumn("since", _since_partition_value(append_id))
        self._files.make_folder()
        index_dir.make_folder()
        rows = batches.drop("batch_no")
        data_uri = self._files.uri
        run_concurrently(
            self._spark,
            lambda: index_entries.select(*_RUNS_SCHEMA.names)
            .write.mode("append")
            .parquet(index_dir.uri),
            lambda: write_csv(
                rows,
                data_uri,
                [*_PARTITION_TYPES],
                DELIVERY_ORDER,
                "gzip",
                index_entries,
                append=True,
            ),
        )
        (self._index / f"{append_id}{_COMMIT_MARKER}").touch()

    def _runs_of(self, append_ids: list[str]) -> DataFrame:
        return read_folders(
            self._spark, [(self._index / name).uri for name in append_ids], _RUNS_SCHEMA
        )

    def _rows_of(self, append_ids: list[str]) -> DataFrame:
        rows = read_csv(self._spark, self._files.uri, _ROWS_SCHEMA, SERIES)
        return rows.filter(substring_index("since", "-", -1).isin(append_ids)).drop(
            "since"
        )


def _since_partition_value(append: str) -> Column:
    timestamp = translate(col("first_init").cast("string"), " -:", "T")
    return concat(coalesce(timestamp, lit("undated")), lit(f"-{append}"))
