"""File-based streaming sources for the input tables."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.operators.joins import stack
from sunledger.plans.inputs import Inputs, input_folders
from sunledger.schemas import INPUT_TABLES
from sunledger.sources.landed import RUN_SUFFIXES, to_run_files
from sunledger.sources.tables import check_schema, conform_to_schema, empty_table
from sunledger.sources.task_files import list_files, resolve_task_folder, with_contents

_MAX_BATCH_BYTES = 256 << 30
_TASK_BYTES = 128 << 20
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class SourceChangedError(RuntimeError):
    """Raised when a source file is modified after being registered with a stream."""


def open_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    work_dir: str,
    num_batches: int,
    excluded_cols: Collection[str] = (),
) -> DataFrame:
    """Read a table from all input folders as a single stream, omitting ``excluded_cols``.

    Data is ingested in whole files, whether the table is one file or a directory. Each micro-batch
    reads up to roughly ``1 / num_batches`` of the table's bytes. Files that arrive later are picked
    up by the next run. Spark never rereads a file, so new rows and revisions must arrive in new
    files. Raises ``SourceChangedError`` if a file has changed since an earlier run.
    """
    sources = Inputs(spark, input_dir).locate(table_name)
    for source in sources:
        check_schema(
            spark.read.parquet(source.uri).schema, INPUT_TABLES[table_name], source.uri
        )
    files = _list_source_files(spark, sources)
    manifest_dir = Location(spark, f"{work_dir}/{table_name}")
    _unrecorded(files, manifest_dir).write.mode("append").parquet(manifest_dir.uri)

    schema = StructType(
        [field for field in INPUT_TABLES[table_name] if field.name not in excluded_cols]
    )
    reader = _build_stream_reader(files, num_batches).schema(schema)
    return stack(
        *[
            conform_to_schema(reader.parquet(_stream_path(source)), schema)
            for source in sources
        ]
    )


def open_run_feed(
    spark: SparkSession, input_dir: str, work_dir: str, num_batches: int
) -> tuple[DataFrame, DataFrame]:
    """Return a stream of raw run files from all input folders, and a static table of empty files.

    Each folder is read from ``run_files.parquet`` if present, otherwise from ``runs/``. As with
    ``open_feed``, files must land atomically: write with a different suffix, then rename. Files in
    ``runs/`` are listed and read on executors to avoid collecting their names on the driver.
    """
    folders = {
        folder.uri: folder for folder in input_folders(spark, input_dir)
    }.values()
    non_parquet_folders = [
        folder for folder in folders if not (folder / "run_files.parquet").exists()
    ]
    roots = list(
        filter(Location.exists, [folder / "runs" for folder in non_parquet_folders])
    )
    streams = []
    empty_file_dfs = [empty_table(spark, INPUT_TABLES["run_files"])]
    if len(non_parquet_folders) < len(folders) or not roots:
        streams.append(open_feed(spark, input_dir, "run_files", work_dir, num_batches))
    if roots and Location(spark, f"{work_dir}/runs").exists():
        raise SourceChangedError(
            "this stream was begun without lists of its run files; start with a new output folder"
        )
    for index, root in enumerate(roots):
        files = list_files(spark, root, RUN_SUFFIXES)
        file_stream = _stream_from_manifests(
            files, Location(spark, f"{work_dir}/run_lists/{index}"), num_batches
        )
        streams.append(
            _to_run_files(
                with_contents(file_stream, resolve_task_folder(spark, root)), root
            )
        )
        empty_files = files.filter("length = 0").withColumn(
            "content", lit(None).cast("binary")
        )
        empty_file_dfs.append(
            _to_run_files(empty_files, root).withColumn(
                "file_id", lit(None).cast("long")
            )
        )
    return stack(*streams), stack(*empty_file_dfs)


def _to_run_files(files: DataFrame, root: Location) -> DataFrame:
    timestamped = files.withColumn("modificationTime", timestamp_millis("modified"))
    return to_run_files(timestamped, root, "uri")


def _stream_from_manifests(
    files: DataFrame, manifest_dir: Location, num_batches: int
) -> DataFrame:
    """Record new files in one manifest per micro-batch, oldest first, and stream the manifests.

    Spark tracks every source file name on the driver, so this limits that state to the manifests.
    """
    spark = files.sparkSession
    batch_bytes = _batch_bytes(files, num_batches)
    new_files = _unrecorded(files, manifest_dir, "uri")
    new_file_count, new_bytes = new_files.agg(count("*"), F.sum("length")).first()
    if new_file_count:
        manifests = new_files.repartitionByRange(
            new_bytes // batch_bytes + 1, "modified", "path"
        )
        manifests.write.mode("append").parquet(manifest_dir.uri)
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=1
    )
    file_stream = (
        reader.schema(files.schema).parquet(manifest_dir.uri).filter("length > 0")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, batch_bytes // _TASK_BYTES
    )
    return file_stream.repartition(num_partitions, "path")


def _batch_bytes(files: DataFrame, num_batches: int) -> int:
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    return min(total_bytes // num_batches + 1, _MAX_BATCH_BYTES)


def _build_stream_reader(files: DataFrame, num_batches: int) -> DataStreamReader:
    return files.sparkSession.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=_batch_bytes(files, num_batches),
    )


def _stream_path(source: Location) -> str:
    """Return a directory's URI, or an exact-match glob as Spark cannot stream a plain file path."""
    if source.is_folder():
        return source.uri
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", source.uri[:-1]) + f"[{source.uri[-1]}]"


def _list_source_files(spark: SparkSession, sources: list[Location]) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        [source.uri for source in sources], recursiveFileLookup=True
    )
    return files.select("path", "length", "modificationTime")


def _unrecorded(
    files: DataFrame, manifest_dir: Location, join_key: str = "path"
) -> DataFrame:
    """Return files not yet in a manifest. Raises ``SourceChangedError`` if a known file changed."""
    manifest_dir.make_folder()
    known_files = (
        files.sparkSession.read.schema(files.schema)
        .parquet(manifest_dir.uri)
        .hint("merge")
    )
    new_files = files.join(known_files, files.columns, "left_anti")
    if changed_file := new_files.join(known_files, join_key, "left_semi").first():
        raise SourceChangedError(
            f"{changed_file[join_key]} has changed since this stream was given it; "
            "land new rows as new files, or start again with a new output folder"
        )
    return new_files


def process_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch, stopping once all available data is processed.

    Batches may be replayed after a failure, so ``process_batch`` must be idempotent.
    """
    process_stream_with_batch_id(
        stream, checkpoint_dir, lambda batch, _: process_batch(batch), output_mode
    )


def process_stream_with_batch_id(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Like ``process_stream``, but also pass the batch ID, which is stable across replays."""
    (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
