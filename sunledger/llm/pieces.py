"""Tokenise documents and split them into pieces that fit a training sequence."""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from sunledger.llm.batches import (
    WordCache,
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    slice_bounds,
)
from sunledger.llm.frames import clean_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256
# Sample text used to detect tokenizers that cannot be applied word by word.
_PROBE_TEXT = "It's  A\nTokenisation, of version2: Done!"


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _iter_token_ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    # Encode one text per call so the library uses only the core allocated to the task.
    for text in texts:
        yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    token_bytes = [
        np.array(ids, _TOKEN_ID_DTYPE).tobytes()
        for ids in _iter_token_ids(tokenizer, texts.to_pylist())
    ]
    return pa.array(token_bytes, pa.binary())


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space between a-z and a following digit or punctuation mark.

    This reduces the number of distinct words. An uppercase letter before a non-ASCII character is
    preserved, because a combining accent may compose with only one case.
    """
    data, offsets = flat_bytes(texts)
    lowercased, _ = flat_bytes(pc.ascii_lower(texts))
    data = np.where(np.roll(data, -1) < 0x80, lowercased, data)
    is_letter, is_digit_or_punct = (
        (data >= ord(low)) & (data <= ord(high)) for low, high in ("az", "!@")
    )
    split_indices = 1 + np.flatnonzero(is_letter[:-1] & is_digit_or_punct[1:])
    normalised = to_binary_array(
        np.insert(data, split_indices, ord(" ")),
        offsets + np.searchsorted(split_indices, offsets),
    )
    return normalised.cast(pa.string())


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a caching encoder that tokenises each distinct word once.

    Words containing only a-z go directly to the model. Other words go through the full tokenizer
    pipeline in batches, separated by a space that is registered as an added token.
    """
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    space_id = tokenizer.token_to_id(" ")
    tokenize = tokenizer.model.tokenize

    def encode_with_model(word: str) -> bytes:
        ids = [token.id for token in tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_with_pipeline(words: list[str]) -> np.ndarray:
        batch_texts = [
            " ".join(batch) + " " for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(_iter_token_ids(tokenizer, batch_texts)),
            _TOKEN_ID_DTYPE,
        )
        end_offsets = np.flatnonzero(ids == space_id) - np.arange(len(words))
        return to_binary_array(
            ids[ids != space_id], np.append(0, end_offsets)
        ).to_numpy(zero_copy_only=False)

    def encode_words(words: list[str]) -> list[bytes]:
        pipeline_words = [
            w for w in words if not (w.isascii() and w.isalpha() and w.islower())
        ]
        encoded = dict(
            zip(pipeline_words, encode_with_pipeline(pipeline_words), strict=True)
        )
        return [
            encoded[word] if word in encoded else encode_with_model(word)
            for word in words
        ]

    cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> pa.Array:
        # Special tokens are matched verbatim, so normalisation could create or corrupt one.
        lowercased = flat_bytes(texts)[0].tobytes().lower()
        if not any(token.encode().lower() in lowercased for token in special_tokens):
            texts = _normalise_texts(texts)
        words = pc.ascii_split_whitespace(texts)
        return cache.translate(words.values, words.offsets.to_numpy())

    return encode


def _split_token_ids(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_bytes, offsets = flat_bytes(token_ids)
    ids = np.insert(
        token_bytes.view(_TOKEN_ID_DTYPE),
        offsets[1:] // _TOKEN_ID_DTYPE.itemsize,
        end_id,
    )
    doc_lengths = np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "token_ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length, token_ids`` (little-endian uint32).

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``. Only
    documents longer than ``capacity`` ids are split, into full pieces and a remainder. Null or
    empty text gives one piece containing the end id. Every row produces its own pieces, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives an empty result.

    ``by_word`` is several times faster. It requires a tokenizer that lowercases, drops whitespace
    and encodes each run of letters independently; other tokenizers raise ``ValueError``.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    probe = pa.array([_PROBE_TEXT])
    probe_tokenizer = _load_tokenizer(tokenizer_json)
    if by_word and _encode_full_texts(probe_tokenizer, probe) != _make_word_encoder(
        probe_tokenizer
    )(probe):
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_json)
        encode = (
            _make_word_encoder(tokenizer)
            if by_word
            else partial(_encode_full_texts, tokenizer)
        )
        for doc_ids, texts in (batch.columns for batch in batches):
            for bounds in slice_bounds(texts):
                yield _split_token_ids(
                    doc_ids[bounds], encode(texts[bounds]), capacity, end_id
                )

    texts = docs.select("doc_id", clean_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, token_ids binary",
    )
