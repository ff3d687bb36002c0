"""Tests for byte-level BPE against the reference split regex and tiktoken."""

import tracemalloc
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sunledger.llm import batches
from sunledger.llm.batches import WordCache
from sunledger.llm.byte_bpe import PairMerger, decode_tokens, encode_texts, read_ranks
from sunledger.llm.pretokenise import Pretokeniser
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted

TRICKY_TEXT = st.text("''  \n\t\u00a0\x85\x1c\x00strevmldS1²é日.😀", max_size=25)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(brute_force.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def pretokeniser():
    return Pretokeniser()


@pytest.fixture(scope="module")
def encode(ranks, pretokeniser):
    cache = WordCache(PairMerger(ranks).encode)
    return lambda texts: cache.translate(
        *pretokeniser.slices(pa.array(texts))
    ).to_pylist()


def reference_token_ids(text: str | None) -> bytes:
    return brute_force.pack_token_ids(
        brute_force.byte_encoding().encode_ordinary(text or "")
    )


@settings(max_examples=600, deadline=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=5))
def test_slices_match_split_regex(pretokeniser, texts):
    slices, offsets = pretokeniser.slices(pa.array(["skipped", *texts])[1:])
    actual = [
        slices[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(TRICKY_TEXT | st.text("'relv ", max_size=25), max_size=5),
    st.integers(1, 12),
)
def test_slices_are_independent_of_window_size(pretokeniser, texts, window_size):
    actual = [[] for _ in texts]
    for slices, offsets in pretokeniser.windows(
        pa.array(["skipped", *texts])[1:], window_size
    ):
        for text_slices, (start, end) in zip(actual, pairwise(offsets), strict=True):
            text_slices += slices[start:end].cast(pa.string()).to_pylist()
    assert actual == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]


def test_peak_memory_does_not_grow_with_text_length(pretokeniser):
    def measure_peak_memory(repeats: int) -> int:
        text = pa.array(["many wörds " * repeats])
        tracemalloc.start()
        try:
            assert (
                sum(len(slices) for slices, _ in pretokeniser.windows(text))
                == 2 * repeats + 1
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1_500_000) < 1.1 * measure_peak_memory(300_000)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aehnt", max_size=120) | TRICKY_TEXT, min_size=1, max_size=5
    )
)
def test_token_ids_match_tiktoken(encode, texts):
    assert encode(texts) == [reference_token_ids(text) for text in texts]


def test_unicode_character_classes_match_tiktoken(encode):
    code_points = [code for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"{chr(code)}'s1" for code in code_points)
    assert encode([text]) == [reference_token_ids(text)]


def test_cache_overflow_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(batches, "CACHE_BYTES", 10)
    for text in ("one two", "two three", "one two"):
        assert encode([text]) == [reference_token_ids(text)]


def test_round_trip_and_offsets_on_edge_cases(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "many words " * 250_000,
        "after the long one",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    result_df = decode_tokens(encode_texts(docs, ranks), ranks)
    for doc_id, ids, ends, decoded in collect_sorted(
        result_df, "doc_id", "token_ids", "token_ends", "decoded"
    ):
        assert (ids, decoded) == (
            reference_token_ids(texts[doc_id]),
            (texts[doc_id] or "").encode(),
        )
        tokens = brute_force.byte_encoding().decode_tokens_bytes(
            np.frombuffer(ids, "<u4").tolist()
        )
        assert ends == brute_force.pack_token_ids(list(accumulate(map(len, tokens))))
    assert result_df.count() == len(texts)
    assert (
        decode_tokens(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )


def test_all_null_or_empty_input_yields_no_tokens(spark, ranks):
    result_df = encode_texts(documents(spark, [None, ""]), ranks)
    assert collect_sorted(result_df, "token_ids", "token_ends") == [(b"", b"")] * 2


def test_decode_returns_empty_for_null_and_raises_on_unknown_ids(spark, ranks):
    assert (
        decode_tokens(make_df(spark, "token_ids binary", [(None,)]), ranks)
        .first()
        .decoded
        == b""
    )
    unknown_ids_df = make_df(
        spark, "token_ids binary", [(brute_force.pack_token_ids([1]),)]
    )
    with pytest.raises(PythonException, match="ids of this vocabulary"):
        decode_tokens(unknown_ids_df, {b"a": 0, b"b": 2}).first()
