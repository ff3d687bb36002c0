"""Tests for grouping spelling variants. The words and their misspellings are synthetic."""

import random
from itertools import product

import pytest

from sunledger.llm import spelling_variants
from sunledger.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_word_occurrences,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted


def run_group_variants(spark, counts, **options) -> list[tuple]:
    words_df = make_df(spark, "word string, n long", list(counts))
    return collect_sorted(
        group_variants(
            with_conflicting_columns(words_df, "form", "root", "head", "rest"),
            **options,
        )
    )


def test_variants_resolve_transitively_to_root(spark):
    counts = {"colour": 40, "color": 20, "colr": 10, "dolor": 11, "odour": 5}
    assert run_group_variants(spark, counts.items()) == [
        ("color", "colour", "colour", 20, 3, 40),
        ("colour", None, "colour", 40, 1, None),
        ("colr", "color", "colour", 10, 1, 20),
        ("dolor", None, "dolor", 11, 1, None),
        ("odour", None, "odour", 5, 0, None),
    ]


def test_ties_break_by_code_point_and_transposition_counts_as_two_edits(spark):
    counts = {"cafe": 1, "café": 9, "cafz": 9, "caf😀": 9, "cfae": 99}
    assert run_group_variants(spark, counts.items())[0] == (
        "cafe",
        "cafz",
        "cafz",
        1,
        3,
        9,
    )


@pytest.mark.parametrize("block_words", [1, 8, 10_000])
def test_dense_vocabulary_matches_brute_force_for_any_block_size(spark, block_words):
    rng = random.Random(1)
    spellings = ("".join(rng.choices("aabé", k=rng.randint(1, 9))) for _ in range(900))
    counts = {word: 2 ** rng.randrange(8) for word in spellings}
    actual = run_group_variants(spark, counts.items(), block_words=block_words)
    assert actual == brute_force.variant_groups(counts)


def test_block_size_is_bounded_when_all_words_share_a_prefix(harsh_spark, monkeypatch):
    suffixes = enumerate(product("abc", repeat=5), 1)
    counts = {"counterrevolution" + "".join(suffix): n for n, suffix in suffixes}
    original_verified = spelling_variants._verified
    captured_entries = []
    monkeypatch.setattr(
        spelling_variants,
        "_verified",
        lambda entries: captured_entries.append(entries) or original_verified(entries),
    )
    assert run_group_variants(
        harsh_spark, counts.items(), block_words=9
    ) == brute_force.variant_groups(counts)
    block_sizes_df = (
        captured_entries[0]
        .filter("longer_by = 0")
        .groupBy("head", "tail", "open")
        .count()
    )
    assert max(collect_sorted(block_sizes_df, "count")) <= (9,)


def test_handles_long_variant_chain_and_very_long_words(spark):
    counts = {"a" * length: 2**length for length in range(1, 40)}
    counts |= {"xy" * 3000: 2, "xy" * 1500 + "z" + "xy" * 1500: 1}
    assert run_group_variants(spark, counts.items()) == brute_force.variant_groups(
        counts
    )


def test_sums_duplicate_counts_and_drops_invalid_rows(spark):
    rows = [
        ("word", 1),
        ("word", 1),
        ("ward", 1),
        (None, 9),
        ("", 9),
        ("cord", None),
        ("lord", 0),
    ]
    assert run_group_variants(spark, rows) == brute_force.variant_groups(
        {"word": 2, "ward": 1}
    )
    assert run_group_variants(spark, []) == []
    with pytest.raises(ValueError, match="circle"):
        run_group_variants(spark, rows, min_ratio=1)


def test_counts_words_over_full_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "Élève ÉLèVE, élève; four four four",
        "filler " * 50_000 + "ÉlèvE",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "word", "n")
    assert collect_sorted(count_words(extract_word_occurrences(docs))) == [
        ("ab" * 20_000, 3),
        ("endoftext", 6),
        ("filler", 50_000),
        ("Élève", 3),
    ]
    assert count_words(extract_word_occurrences(documents(spark, []))).count() == 0
