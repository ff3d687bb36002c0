"""Byte-level BPE encoding and decoding for vocabularies stored as merge ranks.

Token ids are packed as 4-byte little-endian integers. Training data loaders memory-map this layout,
and Spark can hash, slice and concatenate it without iterating over elements.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from sunledger.llm.batches import (
    WordCache,
    to_binary_array,
    flat_bytes,
    map_slices,
    lengths_to_offsets,
)
from sunledger.llm.frames import clean_text, with_struct_fields
from sunledger.llm.pretokenise import Pretokeniser

Ranks = Mapping[bytes, int]

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int64).max
# Pieces up to this many bytes use vectorised merging; longer ones are merged singly with a heap.
_SHORT_SLICE_LENGTH = 32


def read_ranks(path: str) -> Ranks:
    """Load a ``.tiktoken`` file. Each line has a base64 token and its rank, which is its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _tokens_by_id(ranks: Ranks) -> list[bytes | None]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]


class PairMerger:
    """Encodes pretokenised pieces by merging the lowest-ranked adjacent pairs, leftmost first."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._unions = np.array([*merges, (_NO_MERGE, _NO_MERGE)]).T.copy()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece. Pieces in the vocabulary skip merging."""
        ids_by_piece: dict[bytes, bytes] = {}
        by_length = defaultdict(list)
        for piece in pieces:
            if piece in self._ranks:
                ids_by_piece[piece] = self._ranks[piece].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > _SHORT_SLICE_LENGTH:
                ids_by_piece[piece] = self._merge_long(piece)
            else:
                by_length[len(piece)].append(piece)
        ids_by_piece.update(self._merge_short(by_length))
        return [ids_by_piece[piece] for piece in pieces]

    def _merge_short(
        self, by_length: Mapping[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Merge one pair per matrix row at each step, then append the pieces of the new length."""
        pieces = np.empty(0, object)
        symbols = np.empty((0, _SHORT_SLICE_LENGTH), np.int64)
        for length in range(_SHORT_SLICE_LENGTH, 1, -1):
            new_pieces = by_length.get(length, [])
            raw_bytes = np.frombuffer(b"".join(new_pieces), np.uint8).reshape(
                -1, length
            )
            pieces = np.concatenate([pieces, np.array(new_pieces, object)])
            symbols = np.concatenate([symbols, self._byte_ids[raw_bytes]])

            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            indices = np.searchsorted(self._pairs, pairs)
            merge_ranks = np.where(
                self._pairs[indices] == pairs, self._unions[indices], _NO_MERGE
            )
            merge_pos = merge_ranks.argmin(axis=1)
            best_rank = merge_ranks.min(axis=1)
            done = best_rank == _NO_MERGE
            yield from zip(
                pieces[done],
                map(bytes, symbols[done].astype(_TOKEN_ID_DTYPE)),
                strict=True,
            )

            pieces = pieces[~done]
            symbols = symbols[~done]
            merge_pos = merge_pos[~done]
            symbols[np.arange(len(merge_pos)), merge_pos] = best_rank[~done]
            symbols = symbols[np.arange(length) != merge_pos[:, None] + 1].reshape(
                -1, length - 1
            )

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge a piece of any length in O(n log n) with a heap and a linked list of byte spans."""
        size, ranks = len(piece), self._ranks
        ends = {start: start + 1 for start in range(size)}
        starts = {start + 1: start for start in range(size)}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if 0 < middle < size:
                start, end = starts[middle], ends[middle]
                if (rank := ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, size):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends.get(start) == middle and ends.get(middle) == end:
                del ends[middle], starts[middle]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [ranks[piece[start:end]] for start, end in ends.items()], _TOKEN_ID_DTYPE
        ).tobytes()


def _concat_windows(
    windows: Iterator[pa.Array], num_texts: int, token_lengths: np.ndarray
) -> pa.Array:
    """Concatenate each text's per-window token ids into ``token_ids`` and ``token_ends``."""
    ids, ends = bytearray(), bytearray()
    text_offsets, bytes_consumed = np.zeros(num_texts + 1, np.int64), np.zeros(
        num_texts, np.int64
    )
    for packed, offsets in map(flat_bytes, windows):
        id_offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        byte_offsets = lengths_to_offsets(token_lengths[packed.view(_TOKEN_ID_DTYPE)])
        shifts = np.repeat(
            bytes_consumed - byte_offsets[id_offsets[:-1]], np.diff(id_offsets)
        )
        ids += packed.data
        ends += (byte_offsets[1:] + shifts).astype(_TOKEN_ID_DTYPE).data
        text_offsets += id_offsets
        bytes_consumed += np.diff(byte_offsets[id_offsets])
    columns = [
        to_binary_array(np.frombuffer(column, _TOKEN_ID_DTYPE), text_offsets)
        for column in (ids, ends)
    ]
    return pa.StructArray.from_arrays(columns, ["token_ids", "token_ends"])


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenise the full ``text`` and add ``token_ids`` and ``token_ends``, both as packed binary.

    ``token_ends`` holds each token's end byte offset, so any token span can be mapped back to the
    source text. No special tokens are added. Null or empty text yields no tokens, invalid UTF-8 is
    read as U+FFFD, and duplicate rows get identical ids. Existing columns with these names are
    overwritten, and empty input gives empty output. Very long texts are encoded in full but scanned
    in windows, so memory use stays close to the size of the text plus its result.
    """
    pretokeniser = Pretokeniser()
    merger = PairMerger(ranks)
    token_lengths = np.array([len(token or b"") for token in _tokens_by_id(ranks)])

    def encode(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(merger.encode)
        for texts in slices:
            yield _concat_windows(
                starmap(cache.translate, pretokeniser.windows(texts)),
                len(texts),
                token_lengths,
            )

    result_schema = "token_ids binary, token_ends binary"
    return with_struct_fields(
        docs, map_slices(encode, clean_text("text"), result_schema)
    )


def decode_tokens(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null or empty ids give empty bytes.

    The result is binary because a token span may end mid-character. Unknown ids raise an error.
    An existing ``decoded`` column is overwritten, and empty input gives empty output.
    """
    vocabulary = pa.array(_tokens_by_id(ranks), pa.binary())

    def decode(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in slices:
            packed, offsets = flat_bytes(token_ids)
            tokens = vocabulary.take(packed.view(_TOKEN_ID_DTYPE))
            if tokens.null_count or (offsets % _TOKEN_ID_DTYPE.itemsize).any():
                raise ValueError(
                    "token_ids holds something other than ids of this vocabulary"
                )
            data, token_offsets = flat_bytes(tokens)
            yield to_binary_array(
                data, token_offsets[offsets // _TOKEN_ID_DTYPE.itemsize]
            )

    packed_ids = coalesce("token_ids", lit(b""))
    return df.withColumn("decoded", map_slices(decode, packed_ids, "binary"))
