"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
CACHE_BYTES = 96 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CACHE_ENTRY_OVERHEAD = 120
_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SliceFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


class _BroadcastWrapper:
    """Unpickles as the wrapped value. Unlike tasks, broadcasts do not ship class definitions."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size that may contain instances of this package's classes."""
    return spark.sparkContext.broadcast(_BroadcastWrapper(value))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    The default batch is 10,000 rows. It is held twice off-heap and once more by the Python worker,
    even though only one slice is processed at a time. A text larger than the limit is not split.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def slice_bounds(values: pa.Array) -> list[slice]:
    """Return slices of about ``SLICE_BYTES`` over strings or bytes, never splitting a value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def map_slices(func: SliceFunction, values: Column, return_type: str) -> Column:
    """Apply an Arrow UDF to a string or binary column. ``func`` receives all slices of a task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            batch[bounds] for batch in batches for bounds in slice_bounds(batch)
        )

    return arrow_udf(process_batches, return_type)(values)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_unicode_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables. Surrogates map to NUL."""
    codes = np.arange(_CODE_POINTS, dtype="<u4")
    codes[_SURROGATES] = 0
    data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    return to_binary_array(data, character_offsets(data)).cast(pa.string())


def character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character, followed by the final end offset."""
    return np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))


class WordCache:
    """Memoises a word-to-bytes encoder. The cache is cleared once it exceeds ``CACHE_BYTES``."""

    def __init__(self, encode_fn: Callable[[list], Iterable[bytes]]) -> None:
        self._translate = encode_fn
        self._known: dict = {}
        self._bytes = 0

    def translate(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return the concatenated word encodings for each text.

        ``words`` holds the flattened words of all texts; ``text_offsets`` marks text boundaries.
        """
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [word for word in distinct_words if word not in cache]:
            encodings = list(self._translate(cache_misses))
            cache.update(zip(cache_misses, encodings, strict=True))
            self._bytes += sum(map(len, cache_misses + encodings))
            self._bytes += _CACHE_ENTRY_OVERHEAD * len(cache_misses)
        encoded = pa.array([cache[word] for word in distinct_words], pa.binary()).take(
            dict_array.indices
        )
        data, offsets = flat_bytes(encoded)
        return to_binary_array(data, offsets[text_offsets])
