"""Range partitioning of ordered series into equal-sized ranges, without sampling.

Spark finds sort boundaries by sampling, which computes the input twice. When the row count per init
time is known, a running sum over those counts gives the init time at which each range starts. Only
the boundaries are joined to the rows, and each row is assigned a range by binary search.

A run stays in one range unless it exceeds half the range size. Such a hot key is recounted by all
the sort columns, and rows that still tie are split by hash.

``counts`` holds the ``row_count`` per series and value of the first ``order_by`` column, in one or
a few rows. Series missing from it are dropped. A key found only in ``counts`` must be functionally
dependent on the other keys, and is added to the output. Nulls sort last.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from sunledger.functions.columns import partition_salt
from sunledger.operators.joins import join_summary, stack
from sunledger.workspace import checkpoint_with_size

_MAX_BUCKETS = 1024
_NUM_SALTS = 1 << 30


def assign_balanced_ranges(
    df: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_ranges: int,
    min_rows: int = 1,
) -> tuple[DataFrame, int]:
    """Add ``range_no``, numbered across all series, and also return the number of ranges.

    Series are hashed into buckets so that no single task computes the running sum for all of them.
    """
    num_buckets = min(max_ranges, _MAX_BUCKETS)
    bucket = pmod(F.hash(lit(0), *keys), lit(num_buckets))
    bucket_stats = (
        counts.groupBy(bucket).agg(F.sum("row_count"), F.max("row_count")).collect()
    )
    totals = {bucket_id: total for bucket_id, total, _ in bucket_stats}
    offsets = list(
        accumulate((totals.get(i, 0) for i in range(num_buckets)), initial=0)
    )
    num_ranges = max(1, min(max_ranges, offsets[-1] // min_rows))
    size = max(1, -(-offsets[-1] // num_ranges))

    cells = _cells(
        df, counts, keys, order_by, size, max([0, *(row[2] for row in bucket_stats)])
    )
    bucket_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        bucket
    ]
    start = bucket_offset + _rows_before(
        Window.partitionBy(bucket).orderBy(*keys, "_run", "_cell")
    )
    return (
        _with_range_no(
            df, cells.withColumn("before", start), keys, order_by, size, num_ranges
        ),
        num_ranges,
    )


def assign_series_ranges(
    df: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
) -> DataFrame:
    """Add a 0-based ``range_no`` within each series, with about ``size`` rows per range.

    A series of n rows gets range numbers up to ``(n - 1) // size``, independently of other series.
    """
    stats = counts.groupBy(*keys).agg(
        F.sum("row_count").alias("n"), F.max("row_count").alias("m")
    )
    max_series_rows, max_run_rows = stats.agg(F.max("n"), F.max("m")).fillna(0).first()
    cells = _cells(df, counts, keys, order_by, size, max_run_rows)
    start = _rows_before(Window.partitionBy(*keys).orderBy("_run", "_cell"))
    max_bounds = max_series_rows // size + 1
    return _with_range_no(
        df, cells.withColumn("before", start), keys, order_by, size, max_bounds
    )


def _place(order_by: Sequence[str]) -> list[Column]:
    """Build nulls-last sort keys: ``_run`` from the first column and ``_cell`` from all of them."""
    fields = [f"{name} IS NULL AS no_{name}, {name}" for name in order_by]
    return [
        expr(f"struct({fields[0]}) AS _run"),
        expr(f"struct({', '.join(fields)}) AS _cell"),
    ]


def _is_hot_key(size: int) -> Column:
    return col("row_count") > size // 2


def _cells(
    df: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    max_run_rows: int,
) -> DataFrame:
    """Return the ``row_count`` per run (with a null ``_cell``), or per ``_cell`` for hot keys."""
    run_counts = counts.select(*keys, _place(order_by)[0], "row_count")
    keyed_df = df.select(*_existing_columns(keys, df), *_place(order_by))
    if max_run_rows <= size // 2:
        return run_counts.withColumn(
            "_cell", lit(None).cast(keyed_df.schema["_cell"].dataType)
        )
    run_keys = [*keys, "_run"]
    hot_keys = checkpoint_with_size(
        run_counts.filter(_is_hot_key(size)).select(*run_keys).distinct()
    )
    hot_key_rows = join_summary(
        keyed_df, hot_keys, _existing_columns(run_keys, keyed_df)
    )
    cell_counts = hot_key_rows.groupBy(*run_keys, "_cell").agg(
        count("*").alias("row_count")
    )
    return stack(join_summary(run_counts, hot_keys, run_keys, "left_anti"), cell_counts)


def _existing_columns(names: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]


def _rows_before(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("row_count").over(cumulative_window) - col("row_count")


def _with_range_no(
    df: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    max_bounds: int,
) -> DataFrame:
    first_split = expr(f"(before + {size - 1}) div {size}")
    last_split = expr(f"(before + row_count - 1) div {size}")
    splits = explode_outer(
        when(first_split <= last_split, sequence(first_split, last_split))
    )
    split_fraction = (col("cut") * size - col("before")) / col("row_count")
    bound = struct(
        "_run", "_cell", when(_is_hot_key(size), split_fraction).alias("_share")
    )
    by_series = cells.withColumn("cut", splits).groupBy(*keys)
    bounds = by_series.agg(
        (F.min(first_split) - 1).alias("range_no"),
        sort_array(collect_list(when(col("cut").isNotNull(), bound))).alias("_bounds"),
    )

    salt = (
        pmod(F.hash(*df.drop(*keys).columns, partition_salt()), lit(_NUM_SALTS))
        / _NUM_SALTS
    )
    sort_key = struct(*_place(order_by), salt.alias("_share"))
    joined = join_summary(df, bounds, _existing_columns(keys, df))
    joined = joined.withColumns({"_place": sort_key, "_passed": lit(0)})
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = f"_passed + {1 << bit}"
        next_index = expr(
            f"if(get(_bounds, {candidate} - 1) <= _place, {candidate}, _passed)"
        )
        joined = joined.withColumn("_passed", next_index)
    columns = dict.fromkeys([*df.columns, *keys])
    return joined.select(*columns, expr("int(range_no + _passed) AS range_no"))
