"""File system operations that Spark's readers and writers do not cover."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one ``file_path`` row per input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder), spark).toDF(
        "file_path"
    )


class Location:
    """A path on any Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._new_path(f"{self.uri}/{name}"))

    def _at(self, path: JavaObject) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    @property
    def uri(self) -> str:
        return self._path.toString()

    @property
    def store(self) -> str:
        """The URI of the file system's root."""
        uri = self._path.toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/"

    @property
    def path(self) -> str:
        """The path within the file system."""
        return self._path.toUri().getPath()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return self._at(self._path.getParent())

    @property
    def depth(self) -> int:
        """The number of path components."""
        return self._path.depth()

    def behind_mounts(self) -> str:
        """Resolve mount points and return the underlying URI. The path must exist."""
        return self._files.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """List the sorted entry names visible to Spark; empty if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, which appears atomically on any file system."""
        self._files.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        with self.staged() as staging_path:
            stream = self._files.create(staging_path._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def scratch(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is hidden from readers and deleted on exit."""
        scratch_dir = self / f"_staging-{uuid.uuid4().hex}"
        scratch_dir.make_folder()
        try:
            yield scratch_dir
        finally:
            scratch_dir.remove()

    @contextmanager
    def staged(self) -> Iterator["Location"]:
        """Yield a hidden staging path and rename it to this path if the block succeeds.

        Like Spark's streaming checkpoints, this relies on a file system with atomic renames.
        """
        with self.parent.scratch() as scratch_dir:
            staging_path = scratch_dir / "draft"
            yield staging_path
            staging_path.move_to(self)
