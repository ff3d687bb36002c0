"""Input readers shared by all jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from sunledger.files import Location
from sunledger.functions.times import TimestampLike, as_utc
from sunledger.operators.cube import central_forecasts, derive_horizon_mins
from sunledger.operators.forecasts import deduplicate_forecasts
from sunledger.operators.grid import overlapping_regions
from sunledger.operators.joins import broadcast_if_small, stack
from sunledger.operators.observations import (
    readings_to_periods,
    actuals_to_readings,
    latest_readings,
    normalise_actuals,
)
from sunledger.operators.scoring import forecast_errors, join_actuals, known_errors
from sunledger.operators.wide import wide_to_runs
from sunledger.schemas import (
    BACKTEST,
    CREATED,
    CUBE,
    END,
    GRID,
    INPUT_TABLES,
    REGION,
    SERIES,
)
from sunledger.sources import landed
from sunledger.sources.bucketed import read_bucketed
from sunledger.sources.cubes import read_cube
from sunledger.sources.grids import StoredGrid
from sunledger.sources.growing_delivery import INDEX, IncrementalDelivery
from sunledger.sources.published import is_publication_folder, read_published
from sunledger.sources.tables import check_schema, conform_to_schema, read_table
from sunledger.sources.versions import to_deliveries

# Regional scoring tables, bucketed identically by region and period.
SCORING_FORECASTS = "scoring_forecasts.parquet"
SCORING_READINGS = "scoring_readings.parquet"

# Tables that can also be loaded from raw files: table name -> (subfolder, reader).
_FILE_SOURCES: dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]] = {
    "run_files": ("runs", landed.read_run_files),
    "shard_rows": ("shards", landed.read_cv_shards),
    "wide_lines": ("wide", landed.read_wide_csv),
    "model_forecasts": (
        "wide",
        lambda *args: wide_to_runs(landed.read_wide_csv(*args)),
    ),
    "deliveries": ("delivery", landed.read_model_set),
    "delivery_lines": ("delivery", landed.read_csv_lines),
    "national_readings": (
        "actuals",
        lambda *args: actuals_to_readings(landed.read_actuals_csv(*args)),
    ),
}
# Parquet outputs of upstream jobs that can substitute for an input table.
_JOB_OUTPUT_NAMES = {
    "deliveries": ("delivery",),
    "model_forecasts": ("forecasts", "merged", "blended"),
}
# Keys that may appear in only one input folder, because two versions would be indistinguishable.
_FOLDER_UNIQUE_KEYS = {
    "wide_lines": SERIES,
    "delivery_lines": (*BACKTEST, "file_name"),
    "shard_rows": (*BACKTEST, "file_name"),
}


def input_folders(spark: SparkSession, input_dir: str) -> list[Location]:
    """Parse a comma-separated list of input folders, such as the outputs of upstream jobs."""
    return [Location(spark, folder) for folder in str(input_dir).split(",")]


def _with_default_columns(df: DataFrame, name: str, default_model: str) -> DataFrame:
    """Conform rows to a table's schema, defaulting to batch 1 and ``default_model`` if absent."""
    schema = INPUT_TABLES[name]
    model_col = col("model") if "model" in df.columns else lit(default_model)
    defaults = {
        "model": model_col,
        "batch_no": 1,
        "run_id": crc32(model_col.cast("binary")),
    }
    missing = [column for column in schema.names if column not in df.columns]
    return conform_to_schema(
        df.withColumns({key: lit(defaults.get(key)) for key in missing}), schema
    )


def _union_parts(name: str, parts: list[DataFrame]) -> DataFrame:
    """Union the parts of a table read from multiple folders."""
    if name == "deliveries":
        last_batch_no, renumbered = 0, []
        for part in parts:
            min_batch, max_batch = part.agg(
                F.min("batch_no"), F.max("batch_no")
            ).first()
            offset = last_batch_no + 1 - (1 if min_batch is None else min_batch)
            renumbered.append(part.withColumn("batch_no", col("batch_no") + offset))
            last_batch_no = (max_batch or 0) + offset
        return stack(*renumbered)
    if name == "model_releases":
        releases = stack(*parts).distinct()
        _require_unique_keys(name, releases.select("model"))
        return releases
    if key_cols := _FOLDER_UNIQUE_KEYS.get(name):
        _require_unique_keys(
            name, stack(*[part.select(*key_cols).distinct() for part in parts])
        )
    return stack(*parts)


def _require_unique_keys(name: str, keys: DataFrame) -> None:
    duplicates = (
        keys.groupBy(keys.columns).count().filter(col("count") > 1).drop("count")
    )
    if duplicate := duplicates.first():
        raise ValueError(f"several input folders have {name} for {duplicate.asDict()}")


class Inputs:
    """Reads a job's input tables, unioning the rows from all input folders.

    Within a folder, a table is read from the first available of ``<table>.parquet``, an upstream
    job's Parquet output, or a folder of raw files. Deliveries in later folders get higher batch
    numbers. Publications from all folders are read together to avoid duplicate rows when one
    extends another.
    """

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self._spark = spark
        self._input_dir = input_dir
        folders_by_uri = {
            folder.uri: folder for folder in input_folders(spark, input_dir)
        }
        self._folders = list(folders_by_uri.values())
        self._opened: dict[tuple[str, str], list[DataFrame]] = {}
        if missing := [folder.uri for folder in self._folders if not folder.exists()]:
            raise FileNotFoundError(f"there is no input folder {missing[0]}")

    def _found(self, description: str, matches: list) -> list:
        if not matches:
            raise FileNotFoundError(f"there is no {description} in {self._input_dir}")
        return matches

    def locate(self, name: str) -> list[Location]:
        """Return every location of the named Parquet table."""
        paths = [folder / f"{name}.parquet" for folder in self._folders]
        return self._found(f"{name}.parquet", [path for path in paths if path.exists()])

    def has(self, name: str) -> bool:
        """Return whether any input folder contains the table."""
        return any(self._parts(folder, name) for folder in self._folders)

    def table(self, name: str) -> DataFrame:
        """Read one of ``INPUT_TABLES``, validating its schema and converting NaN to null."""
        parts = [part for folder in self._folders for part in self._parts(folder, name)]
        first, *others = self._found(f"{name}.parquet", parts)
        return _union_parts(name, parts) if others else first

    def _parts(self, folder: Location, name: str) -> list[DataFrame]:
        if (folder.uri, name) not in self._opened:
            self._opened[folder.uri, name] = self._open(folder, name)
        return self._opened[folder.uri, name]

    @staticmethod
    def _tables_in(folder: Location, name: str) -> list[Location]:
        """Locate ``<name>.parquet``, falling back to the equivalent upstream job outputs."""
        paths = [
            folder / f"{table}.parquet"
            for table in (name, *_JOB_OUTPUT_NAMES.get(name, ()))
        ]
        return (
            paths[:1] if paths[0].exists() else list(filter(Location.exists, paths[1:]))
        )

    def _open(self, folder: Location, name: str) -> list[DataFrame]:
        if table_paths := self._tables_in(folder, name):
            if table_paths[0].name == f"{name}.parquet":
                return [read_table(self._spark, folder.uri, name)]
            return [self._product(path, name) for path in table_paths]
        if name == "deliveries" and self._publications_in(folder):
            folders = [
                other for other in self._folders if not self._tables_in(other, name)
            ]
            roots = [root for other in folders for root in self._publications_in(other)]
            is_first = folder is next(filter(self._publications_in, folders))
            return (
                [to_deliveries(read_published(self._spark, roots))] if is_first else []
            )
        if name == "deliveries" and (folder / INDEX).exists():
            return [
                _with_default_columns(
                    IncrementalDelivery(self._spark, folder.uri).read(),
                    name,
                    "delivery",
                )
            ]
        subdir, reader = _FILE_SOURCES.get(name, (None, None))
        if subdir and (folder / subdir).exists():
            return [
                _with_default_columns(
                    reader(self._spark, (folder / subdir).uri), name, subdir
                )
            ]
        return []

    def _product(self, path: Location, name: str) -> DataFrame:
        df = self._spark.read.parquet(path.uri)
        if "gsp_id" in df.columns:
            raise ValueError(f"{path.uri} is regional, but {name} are national")
        return _with_default_columns(df, name, path.name.removesuffix(".parquet"))

    @staticmethod
    def _publications_in(folder: Location) -> list[Location]:
        if (folder / "published").exists():
            return [folder / "published"]
        return (
            [folder]
            if folder.name == "published" or is_publication_folder(folder)
            else []
        )

    def published_folders(self, or_any: bool = False) -> list[Location]:
        """Return the publication folders, plus the other input folders if ``or_any`` is set."""
        roots = []
        for folder in self._folders:
            roots += self._publications_in(folder) or ([folder] if or_any else [])
        return self._found("published delivery", roots)

    def cube(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Read model output by horizon from each folder's ``run_cells``, falling back to ``cube/``.

        Stored cubes are pruned to the monthly partitions from ``start`` through ``end``.
        """
        partition_filter, parts = lit(True), []
        if start is not None:
            partition_filter &= col("year_month") >= as_utc(start).isoformat()[:7]
        if end is not None:
            partition_filter &= col("year_month") <= as_utc(end).isoformat()[:7]
        for folder in self._folders:
            if raw_parts := self._parts(folder, "run_cells"):
                parts += map(derive_horizon_mins, raw_parts)
            elif (folder / "cube").exists():
                parts.append(
                    read_cube(self._spark, (folder / "cube").uri).filter(
                        partition_filter
                    )
                )
        return stack(*self._found("run_cells.parquet", parts)).select(*CUBE.names)

    def grid(self) -> DataFrame:
        """The stored regional grid, ``grid.parquet``, with any extensions of it.

        A grid without rows is a ``ValueError``, and so are grids in two folders that overlap.
        """
        parts = []
        for path in self.locate("grid"):
            store = StoredGrid(self._spark, path.parent.uri)
            if not store.builds and not path.names():
                continue
            grid_df = (
                store.read() if store.builds else self._spark.read.parquet(path.uri)
            )
            check_schema(grid_df.schema, GRID, path.uri)
            parts.append(conform_to_schema(grid_df, GRID))
        if not parts or stack(*parts).isEmpty():
            raise ValueError(f"the grid in {self._input_dir} is empty")
        if len(parts) > 1 and (overlap := overlapping_regions(*parts).first()):
            raise ValueError(
                f"several input folders have a grid for {overlap.asDict()}"
            )
        return stack(*parts)

    def model(self, name: str) -> DataFrame:
        """Return a model's national forecasts, deduplicated to one row per run and horizon."""
        return deduplicate_forecasts(
            self.table("model_forecasts").filter(col("model") == name), BACKTEST
        )

    def region_readings(self) -> DataFrame:
        """Return the latest reading for each region and period."""
        return latest_readings(self.table("region_readings")).drop("updated_gmt")

    def national_actuals(self) -> DataFrame:
        """Return national actuals for joining, broadcast if the raw row count is small enough."""
        readings = self.table("national_readings")
        return broadcast_if_small(normalise_actuals(readings), readings.count())

    def _for_scoring(self, name: str) -> list[DataFrame]:
        paths = filter(Location.exists, [folder / name for folder in self._folders])
        return [read_bucketed(self._spark, path.uri) for path in paths]

    def regional_actuals(self) -> DataFrame:
        """Return regional actuals for joining, from raw readings and the bucketed scoring tables.

        The result has a sort-merge join hint: it grows with the data and compresses so well that
        Spark's file size estimate would broadcast millions of rows. It is already partitioned by
        the join key.
        """
        parts = self._for_scoring(SCORING_READINGS)
        if not parts or self.has("region_readings"):
            parts.append(self.table("region_readings"))
        elif len(parts) == 1:
            return readings_to_periods(parts[0], REGION).hint("merge")
        return normalise_actuals(stack(*parts), REGION).hint("merge")

    def regional_forecasts(self) -> DataFrame:
        """Return the ``central_forecasts`` from raw runs and the bucketed scoring tables."""
        parts = self._for_scoring(SCORING_FORECASTS)
        has_cube = any((folder / "cube").exists() for folder in self._folders)
        if not parts or has_cube or self.has("run_cells"):
            parts.append(self.cube())
        elif len(parts) == 1:
            return (
                parts[0]
                .withColumnRenamed("hindcast", "pred")
                .drop("file_id", "output_label")
            )
        return central_forecasts(stack(*parts))

    def delivery_errors(self) -> DataFrame:
        """Return delivery rows that have a matching actual, with their horizon and error."""
        return forecast_errors(
            join_actuals(self.table("deliveries"), self.national_actuals())
        )

    def regional_errors(self) -> DataFrame:
        """Return raw regional central forecasts that have an observed value, with their errors."""
        forecasts = self.regional_forecasts().withColumnsRenamed(
            {"init_time": CREATED, "target": END, "pred": "generation_mw"}
        )
        return known_errors(
            forecast_errors(join_actuals(forecasts, self.regional_actuals()))
        )
