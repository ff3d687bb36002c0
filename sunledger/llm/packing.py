"""Bin packing of pieces into training sequences using best-two-fit (Friesen and Langston).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
which has at most ``capacity`` entries for any corpus. Spark then ranks the pieces of each length
and maps each rank to its planned position. The result matches packing the whole corpus on a
single machine, with no loss of efficiency at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from sunledger.session import shuffle_partitions
from sunledger.workspace import materialise

_SLOT_COLUMNS = (
    "slot_length first_rank end_rank copies first_sequence first_offset".split()
)


def _fill_greedily(length_counts: np.ndarray, free_space: int) -> Counter:
    """Repeatedly select the longest piece that fits, and return the selected counts by length."""
    selected: Counter = Counter()
    max_length = free_space
    while len(candidate_lengths := np.flatnonzero(length_counts[: max_length + 1])):
        length = int(candidate_lengths[-1])
        selected[length] = min(int(length_counts[length]), free_space // length)
        free_space -= length * selected[length]
        max_length = min(free_space, length - 1)
    return selected


def _find_best_pair(length_counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the lengths of the two pieces that best fill the gap, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    lengths = np.flatnonzero(length_counts[: gap + 1])
    shorter = lengths[lengths <= gap // 2][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return ()
    return int(longer[pair_sums.argmax()]), int(shorter[pair_sums.argmax()])


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    A sequence is filled greedily. If it holds more than one piece, the smallest is replaced by two
    unpacked pieces when they fill it better. The pattern is reused while enough pieces remain, so
    the number of iterations depends on the capacity rather than the number of pieces.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    while greedy_pattern := _fill_greedily(length_counts, capacity):
        pattern, min_length = greedy_pattern, min(greedy_pattern)
        free_space = capacity - sum(greedy_pattern.elements())
        if free_space and greedy_pattern.total() > 1:
            remaining_counts = length_counts.copy()
            remaining_counts[list(greedy_pattern)] -= list(greedy_pattern.values())
            if (
                sum(pair := _find_best_pair(remaining_counts, free_space + min_length))
                > min_length
            ):
                pattern = greedy_pattern - Counter([min_length]) + Counter(pair)
        num_sequences = 1 + min(
            (int(length_counts[length]) - max(copies, greedy_pattern[length])) // copies
            for length, copies in pattern.items()
        )
        length_counts[list(pattern)] -= [
            num_sequences * copies for copies in pattern.values()
        ]
        yield pattern, num_sequences


def _allocate_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from piece length and rank range to target sequences and offsets."""
    slots = []
    next_rank: Counter = Counter()
    sequence_id = 0
    for pattern, num_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + copies * num_sequences
            slots.append(
                (length, next_rank[length], end_rank, copies, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += copies * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns, strict=True)))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Every row gets
    a unique position, including duplicates and rows with null ids. A length outside 1 to
    ``capacity`` raises ``ValueError``. Other columns are carried through the shuffle, so drop
    unneeded ones first; existing ``sequence_id`` and ``offset`` columns are replaced. The order of
    equal-length pieces is determined by their ids and the number of shuffle partitions. Empty
    input gives an empty result.
    """
    spark = pieces.sparkSession
    # Salt to avoid skew on common lengths, such as that of full-capacity pieces.
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark))).alias(
        "salt"
    )
    unassigned = pieces.drop("sequence_id", "offset")
    salted = materialise(unassigned.select(struct("*").alias("row"), "length", salt))

    histogram = dict(salted.groupBy("length").count().collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    slots = spark.createDataFrame(_allocate_slots(histogram, capacity))

    buckets = salted.groupBy("length", "salt").count()
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = buckets.select(
        "length", "salt", (cumulative_count - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    ranked = salted.join(buckets, ["length", "salt"]).withColumn("rank", rank)

    in_slot = col("rank").between(col("first_rank"), col("end_rank") - 1)
    assigned = ranked.join(
        broadcast(slots), (col("length") == col("slot_length")) & in_slot
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id, doc_ids, offsets, token_ids``.

    Each group holds at most ``capacity`` pieces and tokens. Other columns are ignored, and empty
    input gives an empty result.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )
