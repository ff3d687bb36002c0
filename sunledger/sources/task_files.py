"""Executor-side file listing, reading and writing with exact control over file names.

Spark's writers generate their own file names, escape directory names, and commit by renaming,
which is a copy on object stores. These tasks access storage directly through PyArrow instead.
Writes are idempotent, so task retries and job reruns are safe. Spark's readers collect every
file's status on the driver, whereas listings built here stay distributed as DataFrames.

A *lines* DataFrame has a numeric ``file`` ID and a ``line`` of text. The ``path`` column, relative
to the folder, is set on the first line of each file and is null on the rest.
"""

import gzip
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cached_property, partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.schemas import BINARY, LONG, STRING, make_schema
from sunledger.session import pickle_by_value, shuffle_partitions
from sunledger.workspace import materialise, checkpoint_summary

# Append a scheme to get the config key for its PyArrow root URI. "{}" is the bucket placeholder.
STORE_CONF_PREFIX = "spark.sunledger.store."

# Maps supported Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {name: name for name in ("file", "hdfs", "s3", "gs", "abfs", "abfss")}
_ARROW_SCHEMES |= {"s3a": "s3", "s3n": "s3"}
# Schemes where partially written files are visible and renames are atomic and cheap.
_FILE_SYSTEMS = ("file", "hdfs")

# Gzip framing (RFC 1952): a header with no file name or timestamp, and an empty final block.
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_CHUNK_SCHEMA = make_schema(
    file=LONG, path=STRING, deflated=BINARY, crc=LONG, size=LONG
)
_READ_BUFFER_BYTES = 1 << 20

# One row per listing entry. Directories have a null length.
_LISTING_SCHEMA = make_schema(path=STRING, uri=STRING, length=LONG, modified=LONG)
# File names that Spark's readers skip, and characters that they escape in file URIs.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r"[^\w/:@&=+$,;!~*'().-]")
# Directory levels whose listing is distributed across tasks: root, backtest and model.
_DISTRIBUTED_LISTING_DEPTH = 3
_ENTRIES_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


class TaskFolder:
    """Executor-side access to a folder. Credentials come from the executors' environment."""

    def __init__(self, root: str, path: str, is_file_system: bool) -> None:
        self._root = root
        self._path = path
        self._is_file_system = is_file_system

    @cached_property
    def _files(self) -> fs.FileSystem:
        filesystem, root = fs.FileSystem.from_uri(self._root)
        return fs.SubTreeFileSystem(root.rstrip("/") + self._path, filesystem)

    def _create(self, path: str) -> pa.NativeFile:
        if self._files.base_fs.type_name in ("local", "hdfs"):
            self._files.create_dir(path.rpartition("/")[0])
        return self._files.open_output_stream(path, compression=None)

    def entries(self, path: str, recursive: bool) -> Iterator[fs.FileInfo]:
        """Yield non-hidden entries, expanding subdirectories into their files if ``recursive``."""
        for entry in self._files.get_file_info(fs.FileSelector(path)):
            if not _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name):
                should_recurse = recursive and entry.type == fs.FileType.Directory
                yield from (
                    self.entries(entry.path, recursive) if should_recurse else [entry]
                )

    def get(self, path: str) -> bytes:
        """Read a file's raw bytes."""
        with self._files.open_input_stream(path, compression=None) as source:
            return source.read()

    def put(self, path: str, content: bytes) -> None:
        """Write a file in place, skipping the write if its content is unchanged."""
        if self._files.get_file_info(path).size == len(content):
            with self._files.open_input_stream(path, compression=None) as existing:
                if existing.read() == content:
                    return
        with self._create(path) as stream:
            stream.write(content)

    def pour(self, path: str, chunks: Iterable[bytes]) -> None:
        """Stream chunks to a file, which only becomes visible at ``path`` once it is closed."""
        staging_path = (
            f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
            if self._is_file_system
            else path
        )
        stream = self._create(staging_path)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(staging_path)
            raise
        if staging_path != path:
            self._files.move(staging_path, path)

    def needs_writing(self, path: str) -> bool:
        """Return whether a file is missing or is a truncated gzip file written by this module."""
        if self._files.get_file_info(path).type == fs.FileType.NotFound:
            return True
        with self._files.open_input_file(path) as existing:
            header = existing.read(len(_GZIP_HEADER))
            if header != _GZIP_HEADER:
                return _GZIP_HEADER.startswith(header)
            existing.seek(0)
            try:
                with gzip.open(existing) as gzip_file:
                    while gzip_file.read(_READ_BUFFER_BYTES):
                        pass
            except EOFError:
                return True
        return False


def resolve_task_folder(spark: SparkSession, folder: Location) -> TaskFolder:
    """Resolve a ``Location`` to a ``TaskFolder`` that executors can open through PyArrow."""
    scheme, bucket = folder.store.removesuffix("/").split("://")
    root = spark.conf.get(STORE_CONF_PREFIX + scheme, None)
    if root is None and scheme not in _ARROW_SCHEMES:
        if (resolved_uri := folder.behind_mounts()) == folder.uri:
            raise ValueError(
                f"tasks cannot open {folder.store}; set {STORE_CONF_PREFIX}{scheme}"
            )
        return resolve_task_folder(spark, Location(spark, resolved_uri))
    root = (root or _ARROW_SCHEMES[scheme] + "://{}/").replace("{}", bucket)
    return TaskFolder(root, folder.path, scheme in _FILE_SYSTEMS)


def list_files(
    spark: SparkSession, root: Location, endings: tuple[str, ...]
) -> DataFrame:
    """Return a snapshot listing of the files under ``root`` that have one of the given suffixes.

    Each row has the file's ``path`` relative to ``root``, its ``uri``, its ``length`` and its
    ``modified`` time in epoch milliseconds.
    """
    folder = resolve_task_folder(spark, root)
    root_uri = root.uri
    schema = to_arrow_schema(_LISTING_SCHEMA)

    def list_directory(path: str, recursive: bool) -> Iterator[dict]:
        for entry in folder.entries(path, recursive):
            if entry.type == fs.FileType.Directory:
                yield {"path": entry.path}
            elif entry.is_file and entry.path.endswith(endings):
                uri = _URI_ESCAPE_PATTERN.sub(
                    lambda match: quote(match[0]), f"{root_uri}/{entry.path}"
                )
                mtime_ms = entry.mtime_ns // 1_000_000
                yield {
                    "path": entry.path,
                    "uri": uri,
                    "length": entry.size,
                    "modified": mtime_ms,
                }

    def expand_dirs(recursive: bool, batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(batch["length"].is_valid()).cast(schema)
            for path in batch.filter(batch["length"].is_null())["path"].to_pylist():
                for entries in batched(
                    list_directory(path, recursive), _ENTRIES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(entries), schema)

    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in _LISTING_SCHEMA
    ]
    listing = (
        spark.range(1, numPartitions=1).select(*null_cols).withColumn("path", lit(""))
    )
    for level in range(1, _DISTRIBUTED_LISTING_DEPTH + 1):
        if level > 1:
            listing = listing.repartition(spark.sparkContext.defaultParallelism, "path")
        listing = listing.mapInArrow(
            partial(pickle_by_value(expand_dirs), level == _DISTRIBUTED_LISTING_DEPTH),
            _LISTING_SCHEMA,
        )
    return materialise(listing)


def with_contents(files: DataFrame, folder: TaskFolder) -> DataFrame:
    """Read the file at each ``path`` into a ``content`` column. Supports batch and streaming."""

    def read_contents(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                content = pa.array([folder.get(path)], pa.binary())
                yield batch.take([row_index]).append_column("content", content)

    return files.mapInArrow(
        pickle_by_value(read_contents),
        StructType([*files.schema, *make_schema(content=BINARY)]),
    )


def _compress_chunks(batches: Batches) -> Iterator[dict]:
    """Compress lines into independent chunks, one per file and batch, that can be concatenated."""
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1), len(file_ids)]
        ):
            file_lines = pa.ListArray.from_arrays([start, end], batch["line"])
            text = pc.binary_join(file_lines, "\n")[0].as_buffer().to_pybytes() + b"\n"
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            yield {
                "file": file_ids[start],
                "path": batch["path"][start].as_py(),
                "deflated": compressor.compress(text)
                + compressor.flush(zlib.Z_SYNC_FLUSH),
                "crc": zlib.crc32(text),
                "size": len(text),
            }


def _gzip(chunks: Iterable[dict]) -> Iterator[bytes]:
    """Wrap chunks in a single gzip member. With multiple members, truncation could go unnoticed."""
    crc = size = 0
    yield _GZIP_HEADER
    for chunk in chunks:
        # CRCs are linear, so advancing over zeros combines them without decompressing the chunk.
        zeros = bytes(chunk["size"])
        crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ chunk["crc"]
        size += chunk["size"]
        yield chunk["deflated"]
    yield _FINAL_DEFLATE_BLOCK + struct.pack("<II", crc, size % (1 << 32))


def _assemble_gzip_files(
    chunks: Iterable[dict],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    for _, file_chunks in groupby(chunks, itemgetter("file")):
        first_chunk = next(file_chunks)
        yield first_chunk["path"], _gzip(chain([first_chunk], file_chunks))


def _write_partitions(
    df: DataFrame, write_partition: Callable[[Batches], None]
) -> None:
    def run_writer(batches: Batches) -> Batches:
        write_partition(batches)
        return iter(())

    df.mapInArrow(pickle_by_value(run_writer), "written boolean").write.format(
        "noop"
    ).mode("append").save()


def _repartition_by_path(files: DataFrame) -> DataFrame:
    return files.repartition(shuffle_partitions(files.sparkSession), "path")


def write_markers(markers: DataFrame, folder: TaskFolder) -> None:
    """Create an empty marker file at each ``path``. Each write is atomic on any storage backend."""

    def write_partition(batches: Batches) -> None:
        for batch in batches:
            for path in batch["path"].to_pylist():
                folder.put(path, b"")

    _write_partitions(_repartition_by_path(markers.select("path")), write_partition)


def write_small_files(lines: DataFrame, folder: TaskFolder) -> None:
    """Write gzip files that fit in task memory.

    Each file's lines must be contiguous and in order within a single partition.
    """

    def write_partition(batches: Batches) -> None:
        for path, chunks in _assemble_gzip_files(_compress_chunks(batches)):
            folder.put(path, b"".join(chunks))

    _write_partitions(lines.select("file", "path", "line"), write_partition)


def write_large_files(lines: DataFrame, folder: TaskFolder) -> None:
    """Write gzip files of any size from globally sorted lines.

    Partitions are compressed in parallel, so the task that writes a file only concatenates chunks.
    """
    schema = to_arrow_schema(_CHUNK_SCHEMA)

    def compress(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist([chunk], schema)
            for chunk in _compress_chunks(batches)
        )

    def write_partition(batches: Batches) -> None:
        for path, chunks in _assemble_gzip_files(
            chunk for batch in batches for chunk in batch.to_pylist()
        ):
            folder.pour(path, chunks)

    compressed = lines.select("file", "path", "line").mapInArrow(
        pickle_by_value(compress), _CHUNK_SCHEMA
    )
    numbered = compressed.withColumn("position", monotonically_increasing_id())
    _write_partitions(
        numbered.repartition("file").sortWithinPartitions("file", "position"),
        write_partition,
    )


def filter_unwritten(files: DataFrame, folder: TaskFolder) -> DataFrame:
    """Return rows whose file at ``path`` is missing or was truncated by an interrupted write."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                list(map(folder.needs_writing, batch["path"].to_pylist()))
            )

    return checkpoint_summary(
        _repartition_by_path(files).mapInArrow(
            pickle_by_value(filter_batches), files.schema
        )
    )
