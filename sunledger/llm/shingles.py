"""Hash word shingles to 64 bits and count the shingles each set shares with other sets."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from sunledger.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    slice_bounds,
)

_POSTINGS_PER_BUCKET = 1 << 20
_MAX_CACHED_SETS = 1 << 18
_MAX_HOT_SHINGLES = 1 << 21
# Added to a hot shingle's count so that it sorts after all other shingles.
_HOT_RANK = 1 << 48
_PACKED_TYPES = {"tags": np.int64, "runs": np.int32, "codes": np.uint32}


class HotShingles(NamedTuple):
    """Shingles that occur in too many sets to process in one task, sorted by hash."""

    hashes: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray


def make_shingler(width: int) -> Callable[[bytes], np.ndarray]:
    """Return a function mapping UTF-8 text to its sorted, distinct ``width``-word shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    multipliers = np.array(
        [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(width)], np.uint64
    )

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        shingle_hashes = np.sort(np.correlate(word_hashes, multipliers[: len(words)]))
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    return hash_shingles


def fingerprint(shingles: np.ndarray) -> list[int]:
    """Return the ``tag`` and ``check`` that together identify a set. The tag is the shuffle key."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64).tolist()


def find_hot_shingles(shingle_sets: DataFrame, min_frequency: int) -> HotShingles:
    """Collect the most frequent shingles of distinct ``tag, hashes`` sets (at most 48 MB)."""
    counts = shingle_sets.select("tag", explode("hashes").alias("hash")).groupBy("hash")
    counts = counts.agg(count("*").alias("holders"), F.min("tag"))
    hot_shingles = counts.filter(col("holders") >= min_frequency).orderBy(
        desc("holders"), "hash"
    )
    hashes, frequencies, min_tags = map(
        np.array, hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    return HotShingles(
        hashes.view(np.uint64)[order], _HOT_RANK + frequencies[order], min_tags[order]
    )


def count_shared_shingles(
    values: DataFrame,
    parse_set: Callable[[bytes], tuple[int, np.ndarray]],
    total: int,
    hot_shingles: HotShingles,
) -> DataFrame:
    """Return partial counts of shared shingles as ``tag, holders, leader, shingles``.

    ``parse_set`` converts each value in the single binary column of ``values`` to a tag and hashes.
    ``total`` is the number of hashes across all distinct sets. Each output row counts the set's
    shingles that occur in exactly ``holders`` sets, whose smallest tag is ``leader``.

    Hashes are shuffled in packed arrays, as a bucket id and a 32-bit code. Shingles that collide
    on both are counted as one, which can only overestimate a set's overlap.

    ``hot_shingles`` are known to be shared and have precomputed holders and leaders. To avoid skew,
    they are partitioned by set tag into a second bucket range, spreading each across all tasks.
    """
    parallelism = values.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, total // _POSTINGS_PER_BUCKET)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_tags: set[int] = set()
        for (column,) in (batch.columns for batch in batches):
            for bounds in slice_bounds(column):
                shingle_sets = dict(map(parse_set, column[bounds].to_pylist()))
                new_sets = {
                    tag: hashes
                    for tag, hashes in shingle_sets.items()
                    if tag not in seen_tags
                }
                if len(seen_tags) > _MAX_CACHED_SETS:
                    seen_tags.clear()
                seen_tags.update(new_sets)
                if any(map(len, new_sets.values())):
                    yield _build_postings(new_sets, buckets, hot_shingles.hashes)

    def aggregate_bucket(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tags, runs, codes = _distinct_runs(batches)
        if key[0].as_py() < buckets:
            columns = _count_sets_per_code(tags, runs, codes)
        else:
            columns = [
                np.repeat(tags, runs),
                hot_shingles.holders[codes],
                hot_shingles.leaders[codes],
            ]
        group_keys = ["tag", "holders", "leader"]
        grouped = pa.table(columns, group_keys).group_by(group_keys, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "shingles"}).to_batches()

    postings = values.mapInArrow(
        emit_postings, "bucket long, tags binary, runs binary, codes binary"
    )
    output_schema = "tag long, holders long, leader long, shingles long"
    return postings.groupBy("bucket").applyInArrow(aggregate_bucket, output_schema)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _build_postings(
    shingle_sets: dict[int, np.ndarray], buckets: int, hot_hashes: np.ndarray
) -> pa.RecordBatch:
    """Build one row per bucket, with a run of codes for each set that has shingles in it."""
    tags = np.array(list(shingle_sets), np.int64)
    hashes = np.concatenate(list(shingle_sets.values()))
    set_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles) for shingles in shingle_sets.values()],
    )
    bucket_ids = ((hashes >> 32) % buckets).astype(np.min_scalar_type(2 * buckets))
    codes = hashes.astype(np.uint32)
    if len(hot_hashes):
        hot_indices = np.searchsorted(hot_hashes[:-1], hashes)
        is_hot = hot_hashes[hot_indices] == hashes
        bucket_ids[is_hot], codes[is_hot] = (
            buckets + tags[set_indices[is_hot]] % buckets,
            hot_indices[is_hot],
        )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int64)
    set_indices = set_indices[order]
    run_starts = _run_starts(bucket_ids * len(shingle_sets) + set_indices)
    run_offsets = np.append(run_starts, len(hashes))
    bucket_offsets = np.append(_run_starts(bucket_ids[run_starts]), len(run_starts))
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_starts[bucket_offsets[:-1]]],
            "tags": to_binary_array(tags[set_indices[run_starts]], bucket_offsets),
            "runs": to_binary_array(
                np.diff(run_offsets).astype(np.int32), bucket_offsets
            ),
            "codes": to_binary_array(codes[order], run_offsets[bucket_offsets]),
        }
    )


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Return a bucket's tags, run lengths and codes, deduplicating sets emitted by several tasks.

    A bucket is normally sorted once. If duplicates inflate it, the buffer is also deduplicated
    each time it doubles in size.
    """
    parts = []
    n_buffered = 0
    capacity = 2 * _POSTINGS_PER_BUCKET
    for batch in batches:
        part = [
            flat_bytes(batch[name])[0].view(dtype)
            for name, dtype in _PACKED_TYPES.items()
        ]
        parts.append(part)
        n_buffered += len(part[-1])
        if n_buffered > capacity:
            parts = [_deduplicate_runs(parts)]
            n_buffered = len(parts[0][-1])
            capacity = max(capacity, 2 * n_buffered)
    return _deduplicate_runs(parts)


def _deduplicate_runs(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    tags, runs, codes = map(np.concatenate, zip(*parts, strict=True))
    # XOR in the first code to distinguish different sets whose tags collide.
    _, first_indices = np.unique(
        tags ^ codes[lengths_to_offsets(runs)[:-1]], return_index=True
    )
    keep_mask = np.zeros(len(tags), bool)
    keep_mask[first_indices] = True
    return [tags[keep_mask], runs[keep_mask], codes[np.repeat(keep_mask, runs)]]


def _count_sets_per_code(
    tags: np.ndarray, runs: np.ndarray, codes: np.ndarray
) -> list[np.ndarray]:
    """For each posting of a shared code, return its tag and the code's set count and lowest tag."""
    tags, set_indices = np.unique(tags, return_inverse=True)
    postings = np.sort(codes.astype(np.int64) << 31 | np.repeat(set_indices, runs))
    set_indices = postings & (1 << 31) - 1
    starts = _run_starts(postings >> 31)
    frequencies = np.diff(starts, append=len(postings))
    is_shared = frequencies > 1
    return [
        tags[set_indices[np.repeat(is_shared, frequencies)]],
        np.repeat(frequencies[is_shared], frequencies[is_shared]),
        np.repeat(tags[set_indices[starts[is_shared]]], frequencies[is_shared]),
    ]
