"""Bloom filters built from DataFrame aggregations, used to prune most rows before a shuffle.

Each key hashes to one 64-bit word and sets three of its fifteen 4-bit lanes. Summing a word's masks
counts the keys per lane, so a single aggregation finds the lanes that were set more than once. Only
non-empty words are stored, folded into as many rows as the session's broadcast limit allows. A
more saturated filter has more false positives, but never a false negative.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    spark_partition_id,
    try_sum,
    when,
    xxhash64,
)

from sunledger.llm.frames import unique_column_name
from sunledger.operators.joins import broadcast_limit
from sunledger.session import shuffle_partitions

# Broadcast size of one stored word.
BYTES_PER_WORD = 32

_PROBES = 3
_LANES_PER_PROBE = 5
_LANE_BITS = 4
_LANE_CAPACITY = (1 << _LANE_BITS) - 1
_LOWEST_BIT_OF_EACH_LANE = int("1" * _PROBES * _LANES_PER_PROBE, 16)
_WORDS_PER_KEY = 2

# Packed probe layout, high bits to low: word index within its range, lane indices, occurrence tag.
_WORDS_PER_RANGE = 1 << 15
_CHOICE_BITS = 3
_WITNESS_BITS = 32
_RANGES_PER_TASK = 4


def _shift_left(bits: Column, shift: Column) -> Column:
    return call_function("shiftleft", bits.cast("long"), shift.cast("int"))


def _word_index(key: str, width: int) -> Column:
    return pmod(xxhash64(key), lit(width))


def _lane_indices(key: str) -> list[Column]:
    hashes = [xxhash64(key, lit(probe)) for probe in range(_PROBES)]
    return [pmod(key_hash, lit(_LANES_PER_PROBE)) for key_hash in hashes]


def _mask(lanes: list[Column]) -> Column:
    def get_probe_bit(probe: int) -> Column:
        return _shift_left(
            lit(1), (probe * _LANES_PER_PROBE + lanes[probe]) * _LANE_BITS
        )

    return reduce(operator.add, map(get_probe_bit, range(_PROBES)))


def _build_probes(df: DataFrame, key: str, width: int) -> DataFrame:
    """Return each key's ``word`` and ``mask``, at most twice per task, partitioned by ``range``.

    Most words receive a single key, so map-side aggregation by word would not shrink the shuffle.
    Instead, each task emits one record per word range: the set of its probes, each packed into an
    integer. Sorting makes duplicate probes adjacent, so they alternate between the task's two
    occurrence tags. The set therefore keeps two copies, however many duplicates there are.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_ranges = max(_RANGES_PER_TASK * num_partitions, -(-width // _WORDS_PER_RANGE))
    *lane_shifts, word_shift = (
        _WITNESS_BITS + _CHOICE_BITS * n for n in range(_PROBES + 1)
    )
    fields = zip(
        [*_lane_indices(key), floor(_word_index(key, width) / num_ranges)],
        [*lane_shifts, word_shift],
    )
    packed = reduce(operator.add, (shiftleft(field, shift) for field, shift in fields))
    occurrence_tag = (
        spark_partition_id().cast("long") * 2 + monotonically_increasing_id() % 2
    )
    probes = (
        df.select(
            (_word_index(key, width) % num_ranges).alias("range"), packed.alias("probe")
        )
        .sortWithinPartitions("range", "probe")
        .withColumn("probe", col("probe") + occurrence_tag)
        .groupBy("range")
        .agg(collect_set("probe").alias("probes"))
        .select("range", explode("probes").alias("probe"))
    )
    word = shiftright("probe", word_shift) * num_ranges + col("range")
    lanes = [shiftright("probe", shift) % (1 << _CHOICE_BITS) for shift in lane_shifts]
    return probes.select("range", word.alias("word"), _mask(lanes).alias("mask"))


def _filter_width(df: DataFrame) -> int:
    return max(1, _WORDS_PER_KEY * df.count())


def _fold(word: Column, mask: Column, max_words: int) -> tuple[Column, Column]:
    """Return the folded word index and mask. Colliding words cycle through a lane's four bits."""
    bit_offset = floor(word / max_words) % _LANE_BITS
    return word % max_words, _shift_left(mask, bit_offset)


@dataclass(frozen=True)
class BloomFilter:
    """A key set that allows false positives. Materialise the input first: it is read twice."""

    words: DataFrame
    width: int
    max_words: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter containing every value of ``key``."""
        width = _filter_width(df)
        probes = df.select(
            _word_index(key, width).alias("word"),
            _mask(_lane_indices(key)).alias("mask"),
        )
        return cls._folded(
            probes.groupBy("word").agg(bit_or("mask").alias("bits")), width
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter containing every value of ``key`` that occurs more than once."""
        lane_counts = try_sum("mask")
        upper_bits = [shiftright(lane_counts, shift) for shift in range(1, _LANE_BITS)]
        any_upper_bit = reduce(lambda acc, x: acc.bitwiseOR(x), upper_bits)
        duplicate_lanes = any_upper_bit.bitwiseAND(_LOWEST_BIT_OF_EACH_LANE)
        may_overflow = count("*") > _LANE_CAPACITY
        bits = (
            when(may_overflow, bit_or("mask")).otherwise(duplicate_lanes).alias("bits")
        )
        width = _filter_width(df)
        words = _build_probes(df, key, width).groupBy("range", "word").agg(bits)
        return cls._folded(words.drop("range"), width)

    @classmethod
    def _folded(cls, words: DataFrame, width: int) -> "BloomFilter":
        max_words = max(1, broadcast_limit(words.sparkSession) // BYTES_PER_WORD)
        words = words.filter(bit_count("bits") >= _PROBES)
        if width > max_words:
            word, bits = _fold(col("word"), col("bits"), max_words)
            words = words.groupBy(word.alias("word")).agg(bit_or(bits).alias("bits"))
        return cls(words, width, max_words)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        word_col = unique_column_name(df, "bloom_word")
        bits_col = unique_column_name(df, "bloom_bits")
        word, mask = _fold(
            _word_index(key, self.width), _mask(_lane_indices(key)), self.max_words
        )
        joined = df.join(
            broadcast(self.words.toDF(word_col, bits_col)),
            word == col(word_col),
            "left",
        )
        is_hit = coalesce(bits_col, lit(0)).bitwiseAND(mask) == mask
        return joined.filter(is_hit).drop(word_col, bits_col), joined.filter(
            ~is_hit
        ).drop(word_col, bits_col)


def bloom_semi_join(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Semi join to a materialised key table, shuffling little more than the returned rows."""
    candidates, _ = BloomFilter.of_keys(keys, join_key).split(df, join_key)
    return candidates.join(keys, join_key, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Anti join to a materialised key table, shuffling little more than the dropped rows."""
    candidates, unmatched = BloomFilter.of_keys(keys, join_key).split(df, join_key)
    return unmatched.unionByName(candidates.join(keys, join_key, "left_anti"))
