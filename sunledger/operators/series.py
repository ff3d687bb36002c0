"""Window operations on time series that avoid processing a whole series in one task.

A window partitioned only by series would put the main backtest in a single task. These operators
partition their windows into weekly blocks, then handle block boundaries using one or two rows per
block. Timestamps must be non-null and unique within a series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from sunledger.functions.times import week_index
from sunledger.workspace import checkpoint_summary


def with_previous(
    rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``; null at the series start."""
    return _with_neighbour(rows, keys, time, columns, "previous", lag, lead)


def with_next(
    rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct of the following row's ``columns``; null at the series end."""
    return _with_neighbour(rows, keys, time, columns, "next", lead, lag)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    output_col: str,
    offset_fn: Callable[..., Column],
    reverse_fn: Callable[..., Column],
) -> DataFrame:
    neighbour = offset_fn(struct(*columns))
    window = Window.partitionBy(*keys, "_block").orderBy(time)
    flagged = rows.withColumn("_block", week_index(time)).withColumns(
        {
            output_col: neighbour.over(window),
            "_far_edge": reverse_fn(time).over(window).isNull(),
        }
    )
    # Both branches of the union read these rows, so checkpoint to avoid computing them twice.
    flagged = checkpoint_summary(
        flagged.withColumn("_near_edge", col(output_col).isNull())
    )
    boundary_rows = (
        flagged.filter(col("_near_edge") | col("_far_edge"))
        .withColumn(output_col, neighbour.over(Window.partitionBy(*keys).orderBy(time)))
        .filter("_near_edge")
    )
    interior_rows = flagged.filter(~col("_near_edge"))
    return interior_rows.unionByName(boundary_rows).select(*rows.columns, output_col)


def with_position(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add the 1-based row number in each series (``position``) and its row count (``positions``).

    ``rows`` is read twice.
    """
    with_block = rows.withColumn("_block", week_index(time))
    series_window = Window.partitionBy(*keys)
    offsets = (
        with_block.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            (F.sum("count").over(series_window.orderBy("_block")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(series_window).alias("positions"),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(time)
    )
    return with_block.join(offsets, [*keys, "_block"]).select(
        *rows.columns,
        (col("_before") + block_row_number).alias("position"),
        "positions",
    )
