"""Discover and read deliveries by their published names.

A folder may contain ``publish_versioned`` output or external CSV files, either directly or in a
numbered folder per backtest. A *publication* is a file or a folder of part files, identified by its
name and location. Native parts (written by this library) encode the publication's checksum and rows
per part in their names, and are committed only once a marker with that checksum exists beside them.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
    try_url_decode,
    when,
    xxhash64,
)

from sunledger.files import Location, list_input_files
from sunledger.operators import lineage
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.text_tables import parse_by_header, header_lines
from sunledger.schemas import BACKTEST, CREATED, DELIVERY, LONG, make_schema
from sunledger.sources.csv_files import scan_csv
from sunledger.sources.landed import CSV_SUFFIX_PATTERN, CSV_SCAN_OPTIONS, with_backtest
from sunledger.sources.tables import empty_table
from sunledger.sources.text_files import number_lines
from sunledger.workspace import materialise, checkpoint_summary, checkpoint_with_size

log = logging.getLogger(__name__)

# CSV readers skip markers because they are empty and hidden. The "=" keeps them in Spark's listing.
PART_NAME = "part-%06d-%s-%d.csv.gz"
MARKER_NAME = "_complete=%s"

_NATIVE_PART_PATTERN = r"\Apart-\d{6}-([0-9a-f]{16})(?:-([1-9]\d*))?\.csv\.gz\z"
_NATIVE_PART_OPTIONS = {
    **CSV_SCAN_OPTIONS,
    "pathGlobFilter": f"part-{'?' * 6}-{'?' * 16}*.csv.gz",
}
_MARKER_PATTERN = r"\A_complete=([0-9a-f]{16})\z"
_PART_AND_MARKER_OPTIONS = {
    **CSV_SCAN_OPTIONS,
    "pathGlobFilter": "{*.csv,*.csv.gz,_complete=*}",
}
# Captures the publication path (relative to the backtest), its model and batch, and the part name.
_PATH_PATTERN = (
    r"\A((?:model=([^/]*)/)?(?:batch_no=(-?\d+)/)?.*?\.csv(?:\.gz)?)(?:/(.*))?\z"
)
_STANDARD_PREFIX = "forecast_v="
_TRAILING_LABELS_PATTERN = r"model_name_\d|model_version_\d|start_date|end_date"
_FILE_BUCKETS = 1 << 16
_ROW_SCHEMA = make_schema(
    publication=LONG, row_id=LONG, **{field.name: field.dataType for field in DELIVERY}
)


class PublicationError(RuntimeError):
    """The data stored under a published name does not match the expected delivery."""


class Published(NamedTuple):
    """A listing of publications, their rows, and the ``lineage.row_checksums`` of each run.

    ``passed_over`` lists the skipped publications, with the reason in ``state``.
    """

    files: DataFrame
    rows: DataFrame
    runs: DataFrame
    passed_over: DataFrame


def is_publication_folder(folder: Location) -> bool:
    """Return whether the folder holds published deliveries, directly or in partition folders."""
    names = folder.names()
    if names and names[0].startswith(("backtest_id=", "model=", "batch_no=")):
        return is_publication_folder(folder / names[0])
    return any(name.startswith(_STANDARD_PREFIX) for name in names)


def _file_key(uri_col: str = "_metadata.file_path") -> Column:
    """Hash a file's URI into a join key; joining rows on long paths costs more than parsing them."""
    return xxhash64(uri_col).alias("file")


def _extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(text), text)


def list_parts(spark: SparkSession, roots: Sequence[Location]) -> DataFrame:
    """List every CSV ``file`` and commit marker under ``roots`` without opening them.

    Each row has its ``publication`` ID and that publication's ``folder_no``, ``backtest_id`` and
    ``file_name`` relative to the backtest. Native parts also have the publication's checksum in
    ``part_of`` and its rows per part in ``part_rows``. Markers have a null ``file`` and the
    committed checksum in ``marked``.
    """

    def list_folder(folder_no: int, root: Location) -> DataFrame:
        scan = spark.read.format("binaryFile").load(
            root.uri, **_PART_AND_MARKER_OPTIONS
        )
        markers = list_input_files(scan).filter(
            col("file_path").contains("/_complete=")
        )
        files = stack(scan.select("_metadata.file_path", _file_key()), markers)
        return with_backtest(files, "file_path", root).withColumn(
            "folder_no", lit(folder_no)
        )

    path = array_join("names", "/")
    file_name = _extract_group(path, _PATH_PATTERN)
    part_name = _extract_group(path, _PATH_PATTERN, 4)
    # "1" and "backtest_id=1" are the same backtest but different locations.
    backtest_folder = try_element_at(split("file_path", "/"), -array_size("names") - 1)
    parts = stack(
        *[list_folder(*indexed_root) for indexed_root in enumerate(roots)]
    ).select(
        xxhash64("folder_no", backtest_folder, file_name).alias("publication"),
        "folder_no",
        *BACKTEST,
        file_name.alias("file_name"),
        "file",
        _extract_group(part_name, _NATIVE_PART_PATTERN).alias("part_of"),
        _extract_group(part_name, _NATIVE_PART_PATTERN, 2)
        .try_cast("long")
        .alias("part_rows"),
        _extract_group(part_name, _MARKER_PATTERN).alias("marked"),
    )
    return checkpoint_summary(parts.filter(col("file_name").isNotNull()))


def _places(parts: DataFrame) -> DataFrame:
    """Aggregate parts to one row per publication, with a non-null ``state`` for those to skip."""
    publications = parts.groupBy(
        "publication", "folder_no", *BACKTEST, "file_name"
    ).agg(F.max("marked").alias("marked"), count("part_of").alias("own_parts"))
    is_unfinished = (col("own_parts") > 0) & col("marked").isNull()
    if example := publications.filter(is_unfinished).first():
        log.warning(
            "passing over unfinished publications, such as %s", example.file_name
        )
    name = col("file_name")
    stem_window = Window.partitionBy(
        *BACKTEST, regexp_replace(name, CSV_SUFFIX_PATTERN, "")
    )
    is_stale = name < F.max(when(~is_unfinished, name)).over(stem_window)
    state = when(is_unfinished, "unfinished").when(is_stale, "stale")
    return publications.withColumn("state", state).drop("own_parts")


def _apply_model_aliases(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    alias_map = create_map(*[lit(text) for pair in aliases.items() for text in pair])
    requested = files.sparkSession.range(1).select(
        explode(alias_map).alias("model", "stem")
    )
    requested = requested.withColumn(
        "stem", regexp_replace("stem", CSV_SUFFIX_PATTERN, "")
    )
    if missing := requested.join(
        files.filter(isnull("state")), "stem", "left_anti"
    ).first():
        raise FileNotFoundError(
            f"there is neither {missing.stem}.csv.gz nor {missing.stem}.csv"
        )
    return files.drop("model").join(requested, "stem")


def list_publications(
    parts: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """List the publications in ``parts``, with metadata parsed from their folder and file names.

    ``aliases`` maps short model names to the files to select, which may have any name; a missing
    file raises ``FileNotFoundError``. Otherwise every file with a standard name is selected, with
    its model taken from its folder, falling back to that name. ``state`` is null for valid
    publications, ``unfinished`` if the commit marker is missing, and ``stale`` for a ``.csv`` that
    also exists as ``.csv.gz``.
    """
    name = col("file_name")
    stem = regexp_replace(substring_index(name, "/", -1), CSV_SUFFIX_PATTERN, "")
    in_model_folder = name.startswith("model=")
    files = (
        _places(parts)
        .withColumn("stem", when(in_model_folder, _url_decode(stem)).otherwise(stem))
        .withColumn(
            "model",
            when(in_model_folder, _url_decode(regexp_extract(name, _PATH_PATTERN, 2))),
        )
        .withColumn("batch_no", _extract_group(name, _PATH_PATTERN, 3).try_cast("int"))
    )
    if aliases:
        files = _apply_model_aliases(checkpoint_summary(files), aliases)
    else:
        files = files.filter(col("stem").startswith(_STANDARD_PREFIX))

    def extract_field(label: str) -> Column:
        return _extract_group(
            "stem", rf"(?:\A|_){label}=(.*?)(?=__?(?:{_TRAILING_LABELS_PATTERN})=|\z)"
        )

    return files.withColumns(
        {
            "model": coalesce("model", "stem"),
            "forecast_version": extract_field("forecast_v"),
        }
        | {"model_name_1": extract_field("model_name_1")}
        | {
            date_col: extract_field(date_col).try_cast("date")
            for date_col in ("start_date", "end_date")
        }
    )


def _build_file_filter(parts: DataFrame) -> Column | None:
    """Build a bounded-size predicate pruning most other files, or None if ``parts`` has no files."""
    buckets = (
        parts.select(pmod("file", lit(_FILE_BUCKETS))).dropna().distinct().collect()
    )
    in_list = ", ".join(str(bucket) for (bucket,) in buckets)
    bucket_expr = f"pmod(xxhash64(_metadata.file_path), {_FILE_BUCKETS})"
    return expr(f"{bucket_expr} IN ({in_list})") if buckets else None


def _scan_external_parts(
    roots: Sequence[Location], parts: DataFrame
) -> list[DataFrame]:
    spark, keys = parts.sparkSession, ["publication"]
    if (file_filter := _build_file_filter(parts)) is None:
        return []

    def read_lines(folder_no: int, root: Location) -> DataFrame:
        publication_lookup = parts.filter(col("folder_no") == folder_no).select(
            "file", *keys
        )

        def add_publication_id(blocks: DataFrame) -> DataFrame:
            return blocks.select("*", _file_key("uri")).join(publication_lookup, "file")

        return number_lines(
            spark.read.text(root.uri, **CSV_SCAN_OPTIONS).filter(file_filter),
            keys,
            add_publication_id,
        )

    lines = stack(*[read_lines(*indexed_root) for indexed_root in enumerate(roots)])
    return [
        parse_by_header(lines, header_lines(lines), keys, DELIVERY).select(
            *keys, *DELIVERY.names
        )
    ]


def _scan_native_parts(
    roots: Sequence[Location], parts: DataFrame, scan_options: dict
) -> list[DataFrame]:
    """Scan files written by this library, adding a ``row_id`` that increases within each file.

    A truncated file does not fail the scan, since it may belong to a neighbouring uncommitted
    publication. Truncation is detected by the checksum instead.
    """
    if (file_filter := _build_file_filter(parts)) is None:
        return []

    def read_rows(folder_no: int, root: Location) -> DataFrame:
        scan = scan_csv(
            parts.sparkSession,
            root.uri,
            DELIVERY,
            ignoreCorruptFiles=True,
            **scan_options,
        )
        row_id = monotonically_increasing_id().alias("row_id")
        rows = scan.filter(file_filter).select(_file_key(), row_id, *DELIVERY.names)
        publication_lookup = parts.filter(col("folder_no") == folder_no).select(
            "file", "publication"
        )
        return join_summary(rows, publication_lookup, ["file"]).drop("file")

    return [read_rows(*indexed_root) for indexed_root in enumerate(roots)]


def read_parts(roots: Sequence[Location], parts: DataFrame) -> DataFrame:
    """Read rows from ``parts``, keyed by ``publication``. External files are parsed by header."""
    is_native = col("part_of").isNotNull()
    native_scans = _scan_native_parts(
        roots, parts.filter(is_native), _NATIVE_PART_OPTIONS
    )
    external_scans = _scan_external_parts(roots, parts.filter(~is_native))
    return stack(
        empty_table(parts.sparkSession, _ROW_SCHEMA), *native_scans, *external_scans
    ).drop("row_id")


def read_single_files(root: Location, files: DataFrame) -> DataFrame:
    """Read this library's single-file gzip exports, keyed by ``publication`` and ``line_no``."""
    scans = _scan_native_parts([root], files, CSV_SCAN_OPTIONS)
    rows = materialise(stack(empty_table(files.sparkSession, _ROW_SCHEMA), *scans))
    first_row_ids = rows.groupBy("publication").agg(F.min("row_id").alias("first_id"))
    line_no = (col("row_id") - col("first_id") + 1).alias("line_no")
    return join_summary(rows, first_row_ids, ["publication"]).select(
        "publication", line_no, *DELIVERY.names
    )


def with_checksums(files: DataFrame, checksums: DataFrame) -> DataFrame:
    """Add each publication's ``row_count`` and ``checksum`` from its ``lineage.row_checksums``."""
    totals = checksums.groupBy("publication").agg(*lineage.merged_checksums())
    joined = files.join(totals, "publication", "left")
    return joined.select(
        *files.columns, "row_count", lineage.checksum().alias("checksum")
    )


def read_published(
    spark: SparkSession,
    roots: Sequence[Location],
    aliases: Mapping[str, str] | None = None,
    pass_over_damaged: bool = False,
) -> Published:
    """Read every valid publication from ``list_publications``, keeping them separate.

    A publication whose rows do not match the checksum in its marker raises ``PublicationError``,
    or is skipped as ``damaged`` if ``pass_over_damaged`` is set.
    """
    parts = list_parts(spark, roots)
    # Several aliases may refer to the same file, so each alias gets its own publication ID.
    listing = list_publications(parts, aliases).withColumnRenamed(
        "publication", "place"
    )
    listing = checkpoint_summary(
        listing.withColumn("publication", xxhash64("place", "model"))
    )
    ids = listing.filter(isnull("state")).select("place", "publication")
    selected_parts = checkpoint_summary(
        parts.withColumnRenamed("publication", "place").join(ids, "place")
    )

    rows = materialise(read_parts(roots, selected_parts))
    runs = checkpoint_summary(lineage.row_checksums(rows, ["publication", CREATED]))
    checksummed = with_checksums(listing, runs)
    marker_checksum = col("marked")
    is_damaged = (
        isnull("state")
        & marker_checksum.isNotNull()
        & ~marker_checksum.eqNullSafe(col("checksum"))
    )
    if pass_over_damaged:
        state = when(is_damaged, "damaged").otherwise(col("state"))
        listing = checkpoint_summary(
            checksummed.withColumn("state", state).select(*listing.columns)
        )
        valid_ids = checkpoint_with_size(
            listing.filter(isnull("state")).select("publication")
        )
        rows, runs = (
            join_summary(df, valid_ids, ["publication"], "left_semi")
            for df in (rows, runs)
        )
    elif damaged := checksummed.filter(is_damaged).first():
        raise PublicationError(
            f"{damaged.file_name} of backtest {damaged.backtest_id} has changed or lost a part"
        )
    files = listing.drop("place", "marked")
    valid_files = files.filter(isnull("state")).drop("state")
    return Published(valid_files, rows, runs, files.dropna(subset="state"))
