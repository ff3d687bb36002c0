"""Sort-merge range join between keys and their matching prefixes.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
either nested or disjoint. Keys and interval endpoints are sorted together and swept once: an
interval is pushed onto a stack at its start and popped at its end, and each key reads the stack.

The key space is range-partitioned into roughly balanced blocks that are swept independently. Each
interval is replicated to every block it overlaps, and equal keys are salted across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    last,
    lit,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from sunledger.llm.frames import evaluate_once
from sunledger.operators.joins import stack
from sunledger.session import shuffle_partitions

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 1 << 15
_SAMPLES_PER_BLOCK = 8
# Number of leading key bytes used for range partitioning. The sweep itself compares full keys.
_RANGE_KEY_BYTES = 128
# Sentinels that sort after every valid UTF-8 byte and every hexadecimal digit, respectively.
_AFTER_BYTES, _AFTER_DIGITS = b"\xff", "G"


def sample_fraction(spark: SparkSession, num_rows: int) -> float:
    """Return the sampling fraction needed to range-partition ``num_rows`` points and prefixes."""
    num_blocks = min(_MAX_BLOCKS, _BLOCKS_PER_TASK * shuffle_partitions(spark))
    return min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(1, num_rows))


def find_matching_prefixes(
    points: DataFrame, prefixes: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Return each ``point`` with a ``stack`` of the entries of its key's prefixes, shortest first.

    ``points`` has ``key, point`` and ``prefixes`` has ``key, entry`` with distinct keys. Keys must
    be valid, non-null strings. ``points`` is scanned once and ``prefixes`` several times.
    ``sample`` holds roughly ``fraction`` of the points (see ``sample_fraction``) and is used only
    to choose block boundaries.
    """
    key = col("key").cast("binary")
    range_key = F.hex(substring(key, 1, _RANGE_KEY_BYTES))
    salted_range_key = concat(range_key, F.hex(xxhash64("point")))
    range_bounds = _compute_range_bounds(
        sample.select(salted_range_key).union(
            prefixes.sample(fraction, 0).select(range_key)
        )
    )

    end_range_key = concat(range_key, lit(_AFTER_DIGITS))
    overlapping_blocks = sequence(
        _block(range_key, range_bounds), _block(end_range_key, range_bounds)
    )
    push_event = struct(key.alias("at"), lit(1).alias("step"))
    pop_event = struct(
        concat(key, lit(_AFTER_BYTES)).alias("at"), lit(-1).alias("step")
    )
    interval_events = prefixes.withColumn("block", explode(overlapping_blocks))
    interval_events = interval_events.select(
        "block", inline(array(push_event, pop_event)), "entry"
    )
    point_block = _block(salted_range_key, range_bounds).alias("block")
    point_events = points.select(
        point_block, key.alias("at"), lit(0).alias("step"), "point"
    )

    sweep_window = Window.partitionBy("block").orderBy("at", desc("step"))
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window)
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    def get_last_pushed(level: int) -> Column:
        pushed_entry = when((col("step") == 1) & (col("depth") == level), col("entry"))
        return last(pushed_entry, ignorenulls=True).over(running_window)

    entries_by_level = array(
        *[get_last_pushed(level) for level in range(1, max_depth + 1)]
    )
    events = stack(interval_events, point_events).withColumn("depth", depth.cast("int"))
    events = events.withColumn("stack", F.slice(entries_by_level, 1, col("depth")))
    return events.filter(col("step") == 0).select("point", "stack")


def _compute_range_bounds(sampled_keys: DataFrame) -> list[str]:
    """Choose block boundaries from a bounded sample. The choice does not affect correctness."""
    sorted_keys = sorted(row[0] for row in sampled_keys.collect())
    return sorted_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]


def _block(range_key: Column, range_bounds: Sequence[str]) -> Column:
    """Find the block index (the number of bounds at or before ``range_key``) by binary search."""
    if not range_bounds:
        return lit(0)
    bounds_array = split(lit(",".join(range_bounds)), ",")
    strides = lit(
        [1 << power for power in reversed(range(len(range_bounds).bit_length()))]
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds_array, index + stride - 1) <= value
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return evaluate_once(range_key, binary_search)
