"""Tests for splitting documents into pieces and packing them into sequences."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from sunledger.llm.pieces import tokenize_into_pieces
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expand_packing_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def cut(docs, capacity: int, by_word: bool = True):
    tokenizer = brute_force.tokenizer_file("word_bpe_49k.json")
    return tokenize_into_pieces(docs, tokenizer, capacity, by_word=by_word)


def test_swapping_smallest_piece_for_pair_uses_fewer_sequences_than_greedy():
    assert expand_packing_plan([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 14), max_size=7))
def test_histogram_packing_matches_brute_force(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_packing_plan(lengths, 30) == brute_force.best_two_fit(lengths, 30)


def test_assigns_each_piece_to_planned_sequence_and_offset(harsh_spark):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.randint(1, 40)) for doc_id in range(150)]
    rows += [(7, 0, 13)] * 70 + [(None, None, 40)] * 2
    pieces_df = with_conflicting_columns(
        make_df(harsh_spark, PIECES_SCHEMA, rows), "offset", "salt", "rank", "row"
    )
    packed_df = pack_pieces(pieces_df, 40)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "length", "salt"
    ) == collect_sorted(pieces_df, "doc_id", "piece", "length", "salt")
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    expected = brute_force.best_two_fit([length for _, _, length in rows], 40)
    assert [sorted(lengths) for lengths in sequences.values()] == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_piece_token_ids_match_reference_tokenizer(spark, by_word):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, " ".join(words(700, 1))]
    pieces_df = cut(
        with_conflicting_columns(documents(spark, texts), "piece", "length"),
        64,
        by_word,
    )
    assert collect_sorted(pieces_df) == [
        (
            doc_id,
            piece_index,
            64 * piece_index,
            len(ids),
            brute_force.pack_token_ids(ids),
        )
        for doc_id, text in enumerate(texts)
        for piece_index, ids in enumerate(brute_force.pieces(text, 64))
    ]


@pytest.mark.parametrize("special", [[], ["<|endoftext|>", "<|ENDOFTEXT|>"]])
def test_by_word_tokenization_matches_reference_on_fuzzed_text(spark, special):
    fragments = [
        *"aJjIEsStd''  \n.,!=<@[1é\u030c\u0307\u0338\u05b0\u00a0\x1c",
        "'ll",
        "'RE",
        *special,
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert collect_sorted(cut(documents(spark, texts), 999), "doc_id", "token_ids") == [
        (doc_id, brute_force.pack_token_ids(*brute_force.pieces(text, 999)))
        for doc_id, text in enumerate(texts)
    ]


def test_by_word_rejects_tokenizer_that_preserves_case_and_whitespace(spark):
    tokenizer = brute_force.tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(documents(spark, []), tokenizer, 8, by_word=True)


def test_sequences_concatenate_piece_token_ids(spark):
    texts = ["a b", "c d e f"]
    short_ids, long_ids = (brute_force.pieces(text, 8)[0] for text in texts)
    sequences_df = assemble_sequences(pack_pieces(cut(documents(spark, texts), 8), 8))
    assert collect_sorted(sequences_df) == [
        (0, [1, 0], [0, 5], brute_force.pack_token_ids(long_ids + short_ids))
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(cut(documents(spark, []), 8), 8).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 8)
