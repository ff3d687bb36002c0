"""Publish deliveries under descriptive, versioned names and export them as single files.

The commit protocol needs no renames. Tasks write parts directly to their final paths, the parts are
read back and verified against the delivery, and only then do tasks write the commit markers.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    lit,
    regexp_replace,
    replace,
    sequence,
    url_encode,
    when,
    xxhash64,
)

from sunledger.files import Location
from sunledger.functions.columns import partition_salt
from sunledger.functions.times import to_utc_date, utc_text
from sunledger.operators import lineage
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.ranges import assign_series_ranges
from sunledger.schemas import (
    BACKTEST,
    CREATED,
    DELIVERY_COLUMNS,
    DELIVERY_MEASURES,
    DELIVERY_ORDER,
    DELIVERY_TIMES,
    SERIES,
    START,
)
from sunledger.shares import repartition_by_row_count
from sunledger.sources import task_files
from sunledger.sources.landed import CSV_SUFFIX_PATTERN
from sunledger.sources.published import (
    MARKER_NAME,
    PART_NAME,
    PublicationError,
    Published,
    list_parts,
    read_parts,
    read_single_files,
    with_checksums,
)
from sunledger.sources.task_files import TaskFolder, resolve_task_folder
from sunledger.workspace import checkpoint_summary

log = logging.getLogger(__name__)

ROWS_PER_PART = 1_000_000

_LOCATION_COLUMNS = [*BACKTEST, "file_name"]
_LINE_ORDER = (*DELIVERY_ORDER, START, *DELIVERY_MEASURES)


def published_name() -> Column:
    """Build the standard name from release columns and a series' ``start_date`` and ``end_date``."""

    def format_field(label: str, column: str | None = None) -> Column:
        return concat(lit(f"{label}="), col(column or label).cast("string"))

    name = concat_ws(
        "__",
        format_field("forecast_v", "forecast_version"),
        format_field("model_name_1"),
        format_field("model_version_1"),
        concat(
            format_field("model_name_2"), lit("__"), format_field("model_version_2")
        ),
        format_field("start_date"),
        format_field("end_date"),
    )
    return concat(name, lit(".csv.gz"))


def _encode_path_segment(column: str) -> Column:
    encoded = replace(url_encode(col(column).cast("string")), lit("*"), lit("%2A"))
    return replace(encoded, lit("%3D"), lit("="))


def _path(*segments: Column) -> Column:
    backtest_folder = format_string("backtest_id=%d", "backtest_id")
    return concat_ws("/", backtest_folder, "file_name", *segments).alias("path")


def _line_order() -> list[Column]:
    """Return sort keys that order by file, with each header row (the one with a path) first."""
    return [col(name).asc_nulls_last() for name in ("file", "path", *_LINE_ORDER)]


def _to_csv_lines(rows: DataFrame) -> DataFrame:
    measures = [col(name).cast("string") for name in DELIVERY_MEASURES]
    line = array_join(array(*map(utc_text, DELIVERY_TIMES), *measures), ",", "")
    header = ",".join(DELIVERY_COLUMNS)
    return rows.withColumn("line", when(col("path").isNull(), line).otherwise(header))


def _build_catalogue(
    runs: DataFrame, releases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    date_bounds = [
        F.min(to_utc_date(CREATED)).alias("start_date"),
        F.max(to_utc_date(CREATED)).alias("end_date"),
    ]
    reason = when(col("forecast_version").isNull(), "the model has no release").when(
        col("start_date").isNull(), "no creation time is known"
    )
    partition_dirs = [
        concat(lit(f"{key}="), _encode_path_segment(key))
        for key in keys
        if key not in BACKTEST
    ]
    return (
        runs.groupBy(*keys)
        .agg(*date_bounds, *lineage.merged_checksums())
        .join(releases, "model", "left")
        .withColumns({"reason": reason, "published_name": published_name()})
        .withColumn("checksum", lineage.checksum())
        .withColumn(
            "file_name",
            concat_ws("/", *partition_dirs, _encode_path_segment("published_name")),
        )
    )


def _find_writable_names(
    targets: DataFrame, existing_parts: DataFrame, rows_per_part: int
) -> DataFrame:
    """Return the targets whose name is unused or holds only files with the same checksum.

    ``finished`` flags committed targets. A target with existing parts keeps their ``part_rows``,
    so rewriting it produces identical files.
    """
    checksum_matches = coalesce("part_of", "marked").eqNullSafe(col("checksum"))
    return (
        targets.join(existing_parts, _LOCATION_COLUMNS, "left")
        .groupBy(*targets.columns)
        .agg(
            bool_and(col("publication").isNull() | checksum_matches).alias("is_own"),
            (count("marked") > 0).alias("finished"),
            coalesce(F.max("part_rows"), lit(rows_per_part)).alias("part_rows"),
        )
        .filter("is_own")
    )


def _write_parts(
    deliveries: DataFrame,
    runs: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    folder: TaskFolder,
) -> None:
    """Write parts for targets from ``_find_writable_names``, skipping existing valid parts."""
    part_id = xxhash64(*keys, "range_no").alias("file")
    path = _path(format_string(PART_NAME, "range_no", "checksum", "part_rows"))
    part_numbers = explode(sequence(lit(0), expr("int((row_count - 1) div part_rows)")))
    for part_size, row_count in (
        targets.groupBy("part_rows").agg(F.sum("row_count")).collect()
    ):
        target_group = targets.filter(col("part_rows") == part_size)
        run_counts = join_summary(runs, target_group.select(*keys), keys, "left_semi")
        rows = assign_series_ranges(
            deliveries, run_counts, keys, DELIVERY_ORDER, part_size
        )
        headers = target_group.withColumn("range_no", part_numbers).select(
            part_id, path
        )
        lines = stack(headers, rows.select(part_id, *DELIVERY_COLUMNS))
        lines = repartition_by_row_count(lines, "file", row_count=row_count)
        task_files.write_small_files(
            _to_csv_lines(lines.sortWithinPartitions(_line_order())), folder
        )


def _with_integrity_status(
    expected: DataFrame, parts: DataFrame, rows: DataFrame
) -> DataFrame:
    """Add ``intact`` (checksum matches) and ``row_count`` for the ``rows`` read from ``parts``."""
    locations = parts.select("publication", *_LOCATION_COLUMNS).distinct()
    actual = with_checksums(locations, lineage.row_checksums(rows, ["publication"]))
    actual = actual.select(
        *_LOCATION_COLUMNS, "checksum", "row_count", lit(True).alias("intact")
    )
    return checkpoint_summary(
        expected.join(actual, [*_LOCATION_COLUMNS, "checksum"], "left").fillna(
            False, "intact"
        )
    )


def _verify_written_parts(targets: DataFrame, root: Location) -> DataFrame:
    parts = checkpoint_summary(
        list_parts(targets.sparkSession, [root]).join(
            targets, _LOCATION_COLUMNS, "left_semi"
        )
    )
    return _with_integrity_status(
        targets.drop("row_count"), parts, read_parts([root], parts)
    )


def _require_intact(statuses: DataFrame) -> None:
    if mismatch := statuses.filter(~col("intact")).first():
        raise PublicationError(
            f"{mismatch.published_name} of backtest {mismatch.backtest_id} holds other rows than these"
        )


def publish_versioned(
    deliveries: DataFrame,
    releases: DataFrame,
    path: str,
    keys: Sequence[str] = SERIES,
    rows_per_part: int = ROWS_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Publish each series as sorted gzip CSV parts in ``<path>/<keys>/<published_name>/``.

    ``keys`` may end in ``batch_no``. Returns the published series with the ``row_count`` that was
    read back, and the series that could not be named, with a ``reason``. An interrupted publication
    is invisible to the library's readers, and a retry completes it using the original part size.
    For a committed publication, only missing or corrupt parts are rewritten. If a name was already
    published with different rows, the remaining series are published and ``PublicationError`` is
    then raised: changed forecasts need a new version.
    """
    if rows_per_part < 1:
        raise ValueError("rows_per_part must be at least 1")
    spark = deliveries.sparkSession
    root = Location(spark, path)
    root.make_folder()
    folder = resolve_task_folder(spark, root)
    runs = checkpoint_summary(lineage.row_checksums(deliveries, [*keys, CREATED]))
    catalogue = checkpoint_summary(_build_catalogue(runs, releases, keys))
    targets = catalogue.filter(col("reason").isNull())

    writable = checkpoint_summary(
        _find_writable_names(targets, list_parts(spark, [root]), rows_per_part)
    )
    pending = writable.filter(~col("finished"))
    _write_parts(deliveries, runs, pending, keys, folder)

    statuses = _verify_written_parts(targets, root)
    if not (mismatches := statuses.filter(~col("intact"))).isEmpty():
        damaged = checkpoint_summary(
            writable.filter("finished").join(mismatches, _LOCATION_COLUMNS, "left_semi")
        )
        if example := damaged.first():
            log.warning(
                "restoring lost or damaged parts, such as of %s", example.published_name
            )
            _write_parts(deliveries, runs, damaged, keys, folder)
            repaired = _verify_written_parts(damaged.select(*targets.columns), root)
            statuses = checkpoint_summary(
                stack(statuses.join(damaged, _LOCATION_COLUMNS, "left_anti"), repaired)
            )
    to_commit = statuses.filter("intact").join(pending, _LOCATION_COLUMNS, "left_semi")
    task_files.write_markers(
        to_commit.select(_path(format_string(MARKER_NAME, "checksum"))), folder
    )
    _require_intact(statuses)
    rejected = catalogue.filter(col("reason").isNotNull()).select(*keys, "reason")
    return statuses.select(*keys, "published_name", "row_count"), rejected


def _deduplicate_publications(published: Published) -> DataFrame:
    """Select one publication per destination name, deduplicating identical copies across folders."""
    checksummed = with_checksums(published.files, published.runs)
    gzip_file_name = regexp_replace("file_name", CSV_SUFFIX_PATTERN, ".csv.gz").alias(
        "file_name"
    )
    name = concat("stem", lit(".csv.gz")).alias("published_name")
    targets = checkpoint_summary(
        checksummed.groupBy(*SERIES, gzip_file_name, name).agg(
            F.min("publication").alias("file"),
            F.min("checksum").alias("checksum"),
            count_distinct("checksum").alias("contents"),
        )
    )
    if conflict := targets.filter(col("contents") > 1).first():
        raise PublicationError(
            f"{conflict.published_name} of backtest {conflict.backtest_id} differs between the folders"
        )
    return targets


def export_publications(published: Published, destination: str) -> DataFrame:
    """Export each publication as one gzip CSV file with one header, and return the rows read back.

    Each file keeps its publication's relative path under ``destination``. Lines are sorted by
    creation time, end, start and then the measures, with nulls last, and are numbered from 1 in
    ``line_no``. Sorting and compression are distributed across tasks; see ``write_large_files``.
    An existing file is never overwritten, and raises ``PublicationError`` if its rows differ.
    """
    spark = published.rows.sparkSession
    root = Location(spark, destination)
    root.make_folder()
    folder = resolve_task_folder(spark, root)
    targets = _deduplicate_publications(published)

    headers = task_files.filter_unwritten(targets.select("file", _path()), folder)
    rows = published.rows.withColumnRenamed("publication", "file")
    lines = stack(
        headers, join_summary(rows, headers.select("file"), ["file"], "left_semi")
    )
    task_files.write_large_files(
        _to_csv_lines(lines.orderBy(*_line_order(), partition_salt())), folder
    )

    parts = checkpoint_summary(
        list_parts(spark, [root]).join(targets.drop("file"), _LOCATION_COLUMNS)
    )
    exported_rows = read_single_files(root, parts)
    _require_intact(_with_integrity_status(targets, parts, exported_rows))
    name_lookup = parts.select("publication", *SERIES, "published_name")
    joined = join_summary(exported_rows, name_lookup, ["publication"])
    return joined.select(*SERIES, "published_name", "line_no", *DELIVERY_COLUMNS)
