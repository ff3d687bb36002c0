"""Convert to and from the wide exchange format: a line per run, a column per quantile and horizon.

Columns vary between files, so wide tables are stored as text lines (see ``text_tables``) and
headers are treated as data. This lets one query plan convert any number of files with any layout.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    crc32,
    flatten,
    get,
    inline,
    lit,
    min_by,
    row_number,
    shiftleft,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from sunledger.functions.headers import (
    FORECAST_HEADER_SUFFIX,
    INIT_HEADER,
    format_header,
    normalise_header,
    parse_header,
)
from sunledger.functions.numbers import to_number
from sunledger.functions.times import to_utc, utc_text
from sunledger.operators.forecasts import drop_empty_rows, quantile_columns
from sunledger.operators.joins import join_summary
from sunledger.operators.text_tables import (
    data_lines,
    header_lines,
    split_fields,
    select_fields,
)
from sunledger.schemas import QUANTILES, SERIES
from sunledger.session import run_concurrently, ensure_parallelism
from sunledger.workspace import checkpoint_summary, checkpoint_with_size

_HEADER_VARIANT_BITS = 20


class WideText(NamedTuple):
    """Header and run lines of wide files, serialised as ``line_text`` and ready to write.

    ``headers`` also lists the ``years`` in which each file has runs.
    """

    headers: DataFrame
    runs: DataFrame


def _with_init(lines: DataFrame) -> DataFrame:
    return data_lines(lines).withColumn(
        "init_time", to_utc(substring_index("line_text", ",", 1))
    )


def unreadable_init_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``melt_wide`` drops because their first field is not a timestamp."""
    return _with_init(lines).filter(col("init_time").isNull()).drop("init_time")


def _forecast_columns(quantiles: Sequence[str] | None) -> Column:
    """Extract the index, header and parsed metadata of each selected column from a header line."""

    def describe_column(header: Column, column_no: Column) -> Column:
        return struct(
            column_no.alias("column_no"),
            header.alias("header"),
            normalise_header(header).alias("normal_header"),
            parse_header(header).alias("meaning"),
        )

    def is_selected(column: Column) -> Column:
        if quantiles is None:
            return (column["column_no"] > 0) & column["header"].contains(
                FORECAST_HEADER_SUFFIX
            )
        return (column["column_no"] > 0) & column["meaning"]["quantile_name"].isin(
            *quantiles
        )

    return F.filter(transform(split_fields(), describe_column), is_selected).alias(
        "columns"
    )


def _with_layout(
    lines: DataFrame, layouts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join data lines with a valid init time to their file's ``columns`` layout."""
    runs = _with_init(ensure_parallelism(lines, *keys, "line_text")).filter(
        col("init_time").isNotNull()
    )
    return join_summary(runs, layouts, keys)


def _explode_columns(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``columns`` into one row per entry, each with the line's ``fields``."""
    split_df = runs.withColumn("fields", split_fields())
    return split_df.select(*keys, "line_no", "init_time", "fields", inline("columns"))


def melt_wide(
    lines: DataFrame, keys: Sequence[str] = (), quantiles: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per line and forecast column, optionally limited to ``quantiles``.

    Nulls are preserved. Each row has the raw ``header`` and a ``normal_header`` shared by all
    header variants of a horizon. Malformed forecast headers give a null ``quantile_name`` and
    ``horizon_mins``. Header lines are deduplicated and parsed once per file, not once per cell.
    """
    headers = header_lines(lines).select(*keys, "line_text").distinct()
    layouts = headers.select(*keys, _forecast_columns(quantiles))
    return _explode_columns(_with_layout(lines, layouts, keys), keys).select(
        *keys,
        "line_no",
        "column_no",
        "init_time",
        "header",
        "normal_header",
        "meaning.*",
        to_number(get("fields", "column_no")).alias("value"),
    )


def _horizon_layouts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each file's ``columns`` array, with one entry of quantile column indices per horizon.

    If a column appears under several headers, each additional variant (``spelling``) adds an entry,
    and all entries for that horizon are flagged as ``respelt``.
    """
    columns = header_lines(lines).select(*keys, inline(_forecast_columns(QUANTILES)))
    variant_window = Window.partitionBy(*keys, "meaning").orderBy("column_no")
    has_variants = count("*").over(Window.partitionBy(*keys, "horizon_mins")) > 1
    entry = struct("horizon_mins", "spelling", "respelt", *QUANTILES)
    quantile_indices = [
        F.min(when(col("meaning.quantile_name") == name, col("column_no"))).alias(name)
        for name in QUANTILES
    ]
    return (
        columns.repartition(*keys)
        .withColumn("spelling", row_number().over(variant_window))
        .groupBy(*keys, "meaning.horizon_mins", "spelling")
        .agg(*quantile_indices)
        .withColumn("respelt", has_variants)
        .groupBy(*keys)
        .agg(collect_list(entry).alias("columns"))
    )


def _horizon_rows(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per line and ``_horizon_layouts`` entry, with all quantile values parsed."""
    values = {name: to_number(get("fields", name)) for name in QUANTILES}
    return _explode_columns(runs, keys).withColumns(values)


def _first_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sort_key = shiftleft("line_no", _HEADER_VARIANT_BITS) + col("spelling")
    first_non_nulls = [
        min_by(q, when(col(q).isNotNull(), sort_key)).alias(q) for q in QUANTILES
    ]
    return rows.groupBy(*keys, "init_time", "horizon_mins").agg(*first_non_nulls)


def wide_to_forecasts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert wide files to non-empty forecast rows, deduplicating to the first non-null value.

    Only potential duplicates are shuffled: cells whose init time appears on several lines, or whose
    horizon has several header variants in the file.
    """
    run_keys = [*keys, "init_time"]
    inits = _with_init(lines).groupBy(*run_keys).agg((count("*") > 1).alias("repeated"))
    layouts, duplicate_inits = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint_with_size(_horizon_layouts(lines, keys)),
        lambda: checkpoint_with_size(inits.filter("repeated")),
    )
    runs = join_summary(
        _with_layout(lines, layouts, keys), duplicate_inits, run_keys, "left"
    )
    rows = _horizon_rows(runs, [*keys, "repeated"])
    needs_dedup = col("repeated").isNotNull() | col("respelt")
    deduplicated = _first_values(rows.filter(needs_dedup), keys)
    # Use a generator to block predicate pushdown, which would parse the values again in filters.
    values = inline(array(struct(*QUANTILES)))
    unique_rows = rows.filter(~needs_dedup).select(*run_keys, "horizon_mins", values)
    return drop_empty_rows(unique_rows.unionByName(deduplicated))


def wide_to_runs(lines: DataFrame) -> DataFrame:
    """Convert one wide file per backtest and model to a forecast table, with one run per line.

    ``run_id`` increases with the line number. Its low bits are a hash of the model, so two models'
    runs with the same init time and line number still sort deterministically.
    """
    run_id = shiftleft("line_no", 32) + crc32(col("model").cast("binary"))
    rows = _horizon_rows(
        _with_layout(lines, _horizon_layouts(lines, SERIES), SERIES), SERIES
    )
    runs = _first_values(rows, [*SERIES, "line_no"])
    return runs.withColumn("run_id", run_id).drop("line_no")


def strip_wide_quantiles(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop the p10 and p90 columns, padding or truncating each line to the header's width."""

    def index_if_retained(header: Column, index: Column) -> Column:
        return when(~(header.startswith("p10") | header.startswith("p90")), index)

    layouts = header_lines(lines).select(
        *keys,
        array_compact(transform(split_fields(), index_if_retained)).alias("places"),
    )
    projected = select_fields(
        join_summary(lines.filter(col("line_text") != ""), layouts, keys)
    )
    return projected.select(
        *keys, "line_no", array_join("texts", ",", "").alias("line_text")
    )


def order_wide_columns(
    forecasts: DataFrame, keys: Sequence[str] = (), keep_empty: bool = True
) -> DataFrame:
    """Return each file's ``years`` and sorted ``horizons``, flagging the quantiles to output.

    If ``keep_empty`` is false, a quantile is included only at horizons with a non-null value.
    """
    include_flags = [
        (lit(True) if keep_empty else count(name) > 0).alias(name)
        for name in quantile_columns(forecasts)
    ]
    per_horizon = forecasts.groupBy(*keys, "horizon_mins").agg(
        struct("horizon_mins", *include_flags).alias("horizon"),
        collect_set(year("init_time")).alias("years"),
    )
    return per_horizon.groupBy(*keys).agg(
        sort_array(collect_list("horizon")).alias("horizons"),
        array_distinct(flatten(collect_list("years"))).alias("years"),
    )


def pivot_to_wide(
    forecasts: DataFrame,
    keys: Sequence[str] = (),
    bare_hours: bool = False,
    keep_empty: bool = True,
) -> WideText:
    """Pivot forecasts to wide files. The input must have at most one row per run and horizon.

    Columns are ordered by quantile (central, p10, p90), then by ascending horizon; see
    ``order_wide_columns``. Missing and null cells are written as empty fields.
    """
    quantiles = quantile_columns(forecasts)
    layouts = checkpoint_with_size(order_wide_columns(forecasts, keys, keep_empty))

    def format_names(quantile: str) -> Column:
        def format_name(horizon: Column) -> Column:
            header = format_header(lit(quantile), horizon["horizon_mins"], bare_hours)
            return when(horizon[quantile], header)

        return transform("horizons", format_name)

    def format_values(quantile: str) -> Column:
        def format_value(horizon: Column, cell: Column) -> Column:
            return when(
                horizon[quantile], coalesce(cell[quantile].cast("string"), lit(""))
            )

        return zip_with("horizons", "cells", format_value)

    def make_null_cell(horizon_mins: Column) -> Column:
        return struct(
            horizon_mins.alias("horizon_mins"), *map(lit(None).alias, quantiles)
        )

    header = concat_ws(",", lit(INIT_HEADER), *map(format_names, quantiles)).alias(
        "line_text"
    )
    line = concat_ws(",", utc_text("init_time"), *map(format_values, quantiles)).alias(
        "line_text"
    )
    cells = collect_list(struct("horizon_mins", *quantiles))
    runs = forecasts.groupBy(*keys, "init_time").agg(cells.alias("cells"))
    # Pad missing horizons with null cells so each run's sorted cells align with the file layout.
    padding = transform(
        array_except("horizons.horizon_mins", "cells.horizon_mins"), make_null_cell
    )
    sorted_cells = sort_array(concat("cells", padding))
    aligned = join_summary(runs, layouts, keys).withColumn("cells", sorted_cells)
    return WideText(
        layouts.select(*keys, header, "years"), aligned.select(*keys, "init_time", line)
    )


def pivot_to_wide_strict(
    forecasts: DataFrame, keys: Sequence[str]
) -> tuple[WideText, DataFrame]:
    """Return wide files for series without duplicates, and the duplicate cells of the rest."""
    duplicates = checkpoint_summary(
        forecasts.groupBy(*keys, "init_time", "horizon_mins")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    valid_forecasts = join_summary(
        forecasts, duplicates.select(*keys).distinct(), keys, "left_anti"
    )
    return pivot_to_wide(valid_forecasts, keys, bare_hours=True), duplicates
