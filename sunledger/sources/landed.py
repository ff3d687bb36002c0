"""Readers for raw files landed by models and earlier releases.

Files are stored in ``<folder>/<backtest_id>/``; those directly in the folder belong to backtest 0.
A CSV file may be uncompressed, gzipped, or a folder of part files under the file's name. The
``backtest_id=<id>/model=<name>`` partition layout that this library writes is also supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    split,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from sunledger.files import Location, list_input_files
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.text_tables import (
    parse_by_header,
    header_lines,
    parse_model_set,
)
from sunledger.schemas import (
    ACTUALS,
    BACKTEST,
    DELIVERY,
    DOUBLE,
    INPUT_TABLES,
    QUANTILES,
    TIME,
    make_schema,
)
from sunledger.sources.text_files import number_lines

CSV_SUFFIX_PATTERN = r"\.csv(\.gz)?\z"
CSV_SCAN_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.{csv,csv.gz}"}
RUN_SCAN_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.{npz,nc}"}
RUN_SUFFIXES = (".npz", ".nc")

_FILE_KEYS = ("backtest_id", "file_name")
_TIEBREAKER_BITS = 21


def path_segments(uri: Column, skip: int) -> Column:
    """Split a scanned file's URI into decoded path segments, dropping the first ``skip``."""
    path = regexp_replace(uri, r"\A[^/]*(//[^/]*)?/", "")
    segments = split(url_decode(replace(path, lit("+"), lit("%2B"))), "/")
    return F.slice(segments, skip + 1, array_size(segments))


def with_backtest(files: DataFrame, uri_col: str, root: Location) -> DataFrame:
    """Add ``backtest_id`` and ``names``, each file's path segments below the backtest folder."""
    is_single_file = root.name.endswith((".csv", ".csv.gz")) or not root.is_folder()
    segments = path_segments(col(uri_col), root.depth - is_single_file)
    digits = regexp_extract(segments[0], r"\A(?:backtest_id=)?(-?\d{1,18})\z", 1)
    folder_id = when((array_size(segments) > 1) & (digits != ""), digits)
    subpath = when(folder_id.isNull(), segments).otherwise(
        F.slice(segments, 2, array_size(segments))
    )
    backtest_id = coalesce(folder_id.cast("long"), lit(0))
    return files.withColumns({"backtest_id": backtest_id, "names": subpath})


def _file_name(root: Location) -> Column:
    """Derive a part's logical CSV file name; top-level parts are named after the root folder."""
    name = col("names")[0]
    # Partition values are encoded twice: by ``encode_keys``, then by Spark.
    model = url_decode(replace(substring_index(name, "=", -1), lit("%25"), lit("%")))
    return (
        when(name.rlike(r"\Amodel=[^=]*\z"), concat(model, lit(".csv")))
        .when(name.rlike(r"\Apart[-=]\d"), f"{root.name}.csv")
        .otherwise(name)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of them, as numbered lines keyed by backtest and file name."""
    root = Location(spark, path)

    def add_file_keys(blocks: DataFrame) -> DataFrame:
        return with_backtest(blocks, "uri", root).withColumn(
            "file_name", _file_name(root)
        )

    scan = spark.read.text(path, **CSV_SCAN_OPTIONS)
    return number_lines(scan, _FILE_KEYS, add_file_keys)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read lines of wide forecast files named by model, preferring ``.csv.gz`` over ``.csv``."""
    lines = read_csv_lines(spark, path).withColumn(
        "model", regexp_replace("file_name", CSV_SUFFIX_PATTERN, "")
    )
    files = lines.select(*_FILE_KEYS, "model").distinct()
    preferred_files = files.groupBy(*BACKTEST, "model").agg(
        F.max("file_name").alias("file_name")
    )
    selected_lines = join_summary(
        lines, preferred_files, preferred_files.columns, "left_semi"
    )
    return selected_lines.select(*INPUT_TABLES["wide_lines"].names)


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery from current or legacy CSV; columns missing from older files are null."""
    lines = read_csv_lines(spark, path)
    return parse_by_header(lines, header_lines(lines), _FILE_KEYS, DELIVERY).select(
        *DELIVERY.names
    )


def read_model_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of deliveries into one DataFrame, using each file's name as its ``model``."""
    parsed = parse_model_set(read_csv_lines(spark, path), BACKTEST)
    return parsed.select(*BACKTEST, "model", *DELIVERY.names)


def read_actuals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read national actuals per period from CSV, regardless of column order or timestamp format."""
    lines = read_csv_lines(spark, path)
    return parse_by_header(lines, header_lines(lines), _FILE_KEYS, ACTUALS).select(
        *ACTUALS.names
    )


def read_cv_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read cross-validation shards, whose unnamed first column is the init time."""
    lines = read_csv_lines(spark, path)
    headers = header_lines(lines).withColumn(
        "line_text", regexp_replace("line_text", r"\A[^,]*", "init_time")
    )
    schema = make_schema(init_time=TIME, **dict.fromkeys(QUANTILES, DOUBLE))
    return parse_by_header(lines, headers, _FILE_KEYS, schema).select(
        *INPUT_TABLES["shard_rows"].names
    )


def _with_series(files: DataFrame, root: Location) -> DataFrame:
    model = when(array_size("names") > 1, col("names")[0]).otherwise(root.name)
    keyed_files = with_backtest(files, "file_path", root).withColumn("model", model)
    return keyed_files.select(*INPUT_TABLES["run_files"].names)


def to_run_files(
    scan: DataFrame, root: Location, uri_col: str = "_metadata.file_path"
) -> DataFrame:
    """Convert a batch or streaming scan of binary files under ``root`` to the ``run_files`` table.

    ``file_id`` increases with modification time, so a rerun takes precedence over the original. A
    path hash in the low bits breaks ties between a run's files that landed in the same millisecond.
    The ID depends only on the file, so it needs no shuffle and is stable as more files land.
    """
    file_path = col(uri_col)
    tiebreaker = pmod(
        xxhash64(path_segments(file_path, root.depth)), lit(1 << _TIEBREAKER_BITS)
    )
    files = scan.select(
        (
            shiftleft(unix_millis("modificationTime"), _TIEBREAKER_BITS) + tiebreaker
        ).alias("file_id"),
        file_path.alias("file_path"),
        col("content").alias("file_bytes"),
    )
    return _with_series(files, root)


def empty_run_files(scan: DataFrame, root: Location) -> DataFrame:
    """Return the zero-byte files a binary scan lists but skips, as ``run_files`` with null IDs."""
    listed = list_input_files(scan).select(
        "*", path_segments(col("file_path"), 0).alias("names")
    )
    scanned = scan.select(path_segments(col("_metadata.file_path"), 0).alias("names"))
    null_columns = {
        "file_id": lit(None).cast("long"),
        "file_bytes": lit(None).cast("binary"),
    }
    return _with_series(
        listed.join(scanned, "names", "left_anti").withColumns(null_columns), root
    )


def read_run_files(
    spark: SparkSession, path: str, pattern: str | None = None
) -> DataFrame:
    """Read per-run array files as raw bytes from one folder per model, including empty files."""
    root = Location(spark, path)
    options = {"pathGlobFilter": pattern} if pattern else {}
    scan = spark.read.format("binaryFile").load(path, **RUN_SCAN_OPTIONS | options)
    return stack(to_run_files(scan, root), empty_run_files(scan, root))
