"""Term tokenisation and test item blocking for operators that match texts against test items.

A term is a maximal sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are
lower-cased. Both rules can be applied to UTF-8 byte by byte.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunledger.llm.batches import to_binary_array, flat_bytes, lengths_to_offsets
from sunledger.llm.frames import clean_text
from sunledger.operators.joins import broadcast_limit
from sunledger.workspace import materialise

UNKNOWN_TERM_ID = -1

# Approximate upper bound on the size of structures built from a block, relative to its text bytes.
_GROWTH_FACTOR = 32
_BYTES_PER_ITEM = 16
_TERM_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALISATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else 0 for byte in range(0x100)
).lower()


class Terms(NamedTuple):
    """Flattened terms. ``starts`` and ``ends`` are byte offsets into the concatenated texts."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    first_terms: np.ndarray
    first_bytes: np.ndarray

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's index in ``vocabulary``, or ``UNKNOWN_TERM_ID`` if it is absent."""
        return (
            pc.index_in(self.values, vocabulary).fill_null(UNKNOWN_TERM_ID).to_numpy()
        )


def split_terms(texts: pa.Array) -> Terms:
    """Split texts into terms. ``texts`` must not contain nulls."""
    data, text_offsets = flat_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_term = np.pad(normalised != 0, 1)
    boundary = ~(in_term[:-1] & in_term[1:])
    boundary[text_offsets] = True
    starts = np.flatnonzero(boundary & in_term[1:])
    ends = np.flatnonzero(boundary & in_term[:-1])
    values = to_binary_array(
        normalised[in_term[1:-1]], lengths_to_offsets(ends - starts)
    )
    return Terms(
        values, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


class ItemBlock(NamedTuple):
    """A block of test item ids and their terms, dictionary-encoded with a per-block vocabulary."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: pa.Array


def _encode_item_block(ids: list, texts: list[str]) -> ItemBlock:
    terms = split_terms(pa.array(texts, pa.string()))
    encoded = terms.values.dictionary_encode()
    term_ids_per_item = np.split(encoded.indices.to_numpy(), terms.first_terms[1:])[:-1]
    return ItemBlock(ids, term_ids_per_item, encoded.dictionary)


def iter_item_blocks(
    items: DataFrame, block_bytes: int | None = None
) -> Iterator[ItemBlock]:
    """Yield the distinct ``item_id, text`` rows in blocks. Empty input yields one empty block.

    A block holds at most ``block_bytes`` of text, or a single oversized item. The default size is
    small enough for an index of the block to fit within the session's broadcast limit.
    """
    if block_bytes is None:
        block_bytes = broadcast_limit(items.sparkSession) // _GROWTH_FACTOR
    distinct = materialise(
        items.select("item_id", clean_text("text").alias("text")).distinct()
    )
    ids, texts, buffered_bytes = [], [], 0
    for item_id, text in distinct.toLocalIterator():
        item_bytes = len(text.encode()) + _BYTES_PER_ITEM
        if ids and buffered_bytes + item_bytes > block_bytes:
            yield _encode_item_block(ids, texts)
            ids, texts, buffered_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        buffered_bytes += item_bytes
    yield _encode_item_block(ids, texts)
