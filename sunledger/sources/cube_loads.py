"""Incremental cube storage with support for resumable loads and late-arriving reruns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from sunledger.files import Location
from sunledger.operators.cube import RUN_FILE_KEYS, slab_counts
from sunledger.operators.joins import join_summary
from sunledger.schemas import CUBE, SERIES, make_schema
from sunledger.sources.tables import read_folders
from sunledger.workspace import checkpoint_summary

_RUN_KEYS = (*SERIES, "init_time")
_FILES_SCHEMA = make_schema(**{name: CUBE[name].dataType for name in RUN_FILE_KEYS})


class IncrementalCube:
    """An append-only cube that stores each run file at most once.

    Each ``load-N`` directory contains the data (``cells``) and manifest (``files``) for a batch of
    files. It is committed by a single rename, so readers never see a partial file and the data
    always matches the manifest. A rerun supersedes its run through the manifest alone, so merge
    cost depends only on the size of the reruns. To drop superseded cells, pass the result of
    ``read_latest`` to ``write_cube``.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)

    def files(self) -> DataFrame:
        """Read the manifest of all ingested files and their run keys."""
        return read_folders(self._spark, self._folders("files"), _FILES_SCHEMA)

    def latest_files(self) -> DataFrame:
        """Return the latest file per run, with the count of earlier files as ``replaced_files``."""
        return (
            self.files()
            .groupBy(*_RUN_KEYS)
            .agg(
                F.max("file_id").alias("file_id"),
                (count("*") - 1).alias("replaced_files"),
            )
        )

    def read(self) -> DataFrame:
        """Read all stored cells, including those superseded by reruns."""
        return read_folders(self._spark, self._folders("cells"), CUBE)

    def read_latest(self) -> DataFrame:
        """Read only the cells from each run's latest file."""
        return join_summary(
            self.read(), _superseded_files(self.files()), RUN_FILE_KEYS, "left_anti"
        )

    def new_files(self, cube: DataFrame) -> DataFrame:
        """Return the files in ``cube`` not yet ingested. ``has_repeats`` flags duplicate rows.

        Forecast values are not read. If all files are in the manifest, only file keys are read.
        """
        if self._root.names():
            pending = checkpoint_summary(
                self._unrecorded(cube.select(*RUN_FILE_KEYS).distinct())
            )
            if pending.isEmpty():
                return pending.withColumn("has_repeats", lit(False))
            cube = join_summary(cube, pending, RUN_FILE_KEYS, "left_semi")
        has_duplicates = (F.sum("repeated_rows") > 0).alias("has_repeats")
        return checkpoint_summary(
            slab_counts(cube).groupBy(*RUN_FILE_KEYS).agg(has_duplicates)
        )

    def load(
        self,
        cube: DataFrame,
        files: DataFrame | None = None,
        instalments: int = 1,
        stop_after: int | None = None,
    ) -> int:
        """Load the files in ``cube`` not yet ingested, and return the number of batches committed.

        Files are committed in arrival order, in about ``instalments`` equal batches, which limits
        the work lost on failure. ``stop_after`` caps the number of batches in this call. Pass some
        or all rows of an earlier ``new_files`` result as ``files`` to skip file discovery.
        """
        pending = self._pending(cube, files)
        quantiles = [step / instalments for step in range(instalments + 1)]
        bounds = pending.agg(percentile_approx("file_id", quantiles)).first()[0]
        if bounds is None:
            return 0
        lower_bound = bounds[0]
        upper_bounds = sorted(set(bounds[1:]))[:stop_after]
        for upper_bound in upper_bounds:
            in_range = col("file_id").between(lower_bound, upper_bound)
            batch = pending.filter(in_range)
            self._commit(cube.filter(in_range), to_store=batch, to_record=batch)
            lower_bound = upper_bound + 1
        return len(upper_bounds)

    def merge(self, cube: DataFrame, files: DataFrame | None = None) -> None:
        """Upsert runs: each new file replaces its entire run unless a later file exists.

        A file that is already superseded on arrival is only added to the manifest. Merges are
        idempotent and order-independent. For ``files``, see ``load``.
        """
        pending = self._pending(cube, files)
        if not pending.isEmpty():
            superseded = _superseded_files(
                self.files().unionByName(pending.select(*RUN_FILE_KEYS))
            )
            latest = pending.join(superseded, list(RUN_FILE_KEYS), "left_anti")
            self._commit(cube, to_store=latest, to_record=pending)

    def _folders(self, subdir: str) -> list[str]:
        return [
            f"{self._root.uri}/{load_name}/{subdir}" for load_name in self._root.names()
        ]

    def _unrecorded(self, files: DataFrame) -> DataFrame:
        return files.join(self.files(), list(RUN_FILE_KEYS), "left_anti")

    def _pending(self, cube: DataFrame, files: DataFrame | None) -> DataFrame:
        return (
            self.new_files(cube)
            if files is None
            else checkpoint_summary(self._unrecorded(files))
        )

    def _commit(
        self, cube: DataFrame, to_store: DataFrame, to_record: DataFrame
    ) -> None:
        """Commit a load in one input scan, then shuffle only the few files that need deduplication."""
        cells = join_summary(cube, to_store, RUN_FILE_KEYS).select(
            *CUBE.names, "has_repeats"
        )
        load_dir = self._root / f"load-{len(self._root.names()) + 1:06d}"
        with load_dir.staged() as staging_dir, self._root.scratch() as scratch_dir:
            partitioned_dir = scratch_dir / "cells"
            cells_dir = staging_dir / "cells"
            cells.write.partitionBy("has_repeats").parquet(partitioned_dir.uri)
            if (clean_partition := partitioned_dir / "has_repeats=false").exists():
                clean_partition.move_to(cells_dir)
            cells_with_duplicates = read_folders(
                self._spark, [partitioned_dir.uri], CUBE
            )
            cells_with_duplicates.distinct().write.mode("append").parquet(cells_dir.uri)
            to_record.select(*RUN_FILE_KEYS).write.parquet((staging_dir / "files").uri)


def _superseded_files(files: DataFrame) -> DataFrame:
    with_last_id = files.withColumn(
        "last_id", F.max("file_id").over(Window.partitionBy(*_RUN_KEYS))
    )
    return with_last_id.filter(col("file_id") < col("last_id")).drop("last_id")
