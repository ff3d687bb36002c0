"""Tests for detecting and removing benchmark contamination, using synthetic data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.decontamination import find_contamination, remove_contamination
from sunledger.llm.suffix_automaton import SuffixAutomaton
from sunledger.llm.terms import UNKNOWN_TERM_ID, iter_item_blocks
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, plan_of, collect_sorted

QUESTION = "Which planet of the solar system is nearest to the sun on average?"


def overlaps(spark, texts: list, items: list[tuple], **options) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, texts), "n_hit", "finding", "digest"
    )
    result_df = find_contamination(
        docs, with_conflicting_columns(benchmark(spark, items), "spans"), **options
    )
    assert {"finding", "digest", "a.b"} < set(result_df.columns)
    results = []
    for row in sorted(result_df.drop("text").collect()):
        hit_positions = [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ]
        assert row.n_hit == len(hit_positions)
        results.append((row.n_words, hit_positions, row.item_ids))
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5)), max_size=5
    ),
    st.lists(st.text("abcd", max_size=25), max_size=3),
)
def test_automaton_finds_all_matching_windows_and_items(items, texts):
    alphabet = sorted({letter for item, _ in items for letter in item})
    widths = [min(width, len(item)) for item, width in items]

    def to_term_ids(text: str) -> np.ndarray:
        return np.array(
            [alphabet.index(c) if c in alphabet else UNKNOWN_TERM_ID for c in text],
            np.int32,
        )

    automaton = SuffixAutomaton(
        [to_term_ids(item) for item, _ in items], widths, len(alphabet)
    )
    starts = np.cumsum([0, *map(len, texts)])
    expected = []
    for start, text in zip(starts, texts):
        for end in range(1, len(text) + 1):
            matching_items = {
                index
                for index, ((item, _), width) in enumerate(zip(items, widths))
                if width <= end and text[end - width : end] in item
            }
            if matching_items:
                max_width = max(widths[index] for index in matching_items)
                expected.append(
                    (start + end - max_width, start + end - 1, matching_items)
                )
    matches = automaton.matches(to_term_ids("".join(texts)), starts)
    assert [
        (*span, automaton.items_with({window})) for *span, window in matches
    ] == expected


def test_ten_consecutive_words_match_but_nine_do_not(spark):
    texts = [
        "So: WHICH planet, of the solar-system, is nearest to the moon?",
        "which planet of the solar system is nearest to",
        "the sun on average",
        "It is Mercury; it is not Venus.",
    ]
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (2, "it is mercury"),
        (None, "Venus"),
    ]
    assert overlaps(spark, texts, items) == [
        (12, list(range(1, 11)), ["10", "9"]),
        (9, [], []),
        (4, [], []),
        (7, [0, 1, 2, 6], ["2"]),
    ]


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(100, None), (60, None), (100, 400)]
)
def test_dense_overlaps_match_brute_force_for_any_block_size(
    spark, percent, block_bytes
):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(words(rng.randint(3, 14), item_id, 3)))
        for item_id in range(25)
    ]
    texts = [
        " ".join(words(rng.randrange(60), 100 + doc_id % 50, 4)) for doc_id in range(60)
    ]
    options = {
        "min_words": 5,
        "min_coverage": percent / 100,
        "block_bytes": block_bytes,
    }
    expected = [brute_force.overlap(text, items, 5, percent) for text in texts]
    assert overlaps(spark, texts, items, **options) == expected


def test_blocks_respect_size_limit_and_contain_each_item_once(spark):
    items = [(item_id, " ".join(words(10, item_id))) for item_id in range(20)] * 2 + [
        (20, "long " * 500)
    ]
    blocks = [block.ids for block in iter_item_blocks(benchmark(spark, items), 300)]
    assert sorted(item_id for block in blocks for item_id in block) == list(range(21))
    assert max(map(len, blocks)) == 3 and [20] in blocks


def test_handles_edge_cases_long_texts_and_empty_inputs(spark):
    texts = [*EDGE_CASE_TEXTS, "filler " * 600_000 + QUESTION, f"{QUESTION} " * 3000]
    items = list(enumerate([*EDGE_CASE_TEXTS, QUESTION]))
    assert overlaps(spark, texts, items) == [
        brute_force.overlap(text, items) for text in texts
    ]
    assert overlaps(spark, ["two words", None], []) == [(2, [], []), (0, [], [])]
    assert overlaps(spark, [], items) == []
    with pytest.raises(ValueError, match="min_coverage"):
        overlaps(spark, [], items, min_coverage=0)


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_redacts_passages_and_drops_benchmark_copies(request, session):
    spark = request.getfixturevalue(session)
    filler = "é " * 20
    rows = [
        (1, f"{filler}({QUESTION}) Ünï: so true… {filler}"),
        (2, f"Quiz: {QUESTION}"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "Clean."),
        (5, "Clean."),
        (None, "It is so true, is it?"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "finding", "spans"
    )
    items = benchmark(spark, [(1, QUESTION), (2, "So true")])

    cleaned_df = remove_contamination(docs, items)

    assert sorted(cleaned_df.dtypes) == sorted(docs.dtypes)
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, f"{filler}([REMOVED]?) Ünï: so true… {filler}"),
        *rows[2:6],
        (None, "It is [REMOVED], is it?"),
    ]
    assert remove_contamination(documents(spark, []), items).count() == 0


def test_documents_are_scanned_once_and_not_shuffled(spark):
    docs = spark.range(3).selectExpr("string(id) AS text")
    for operator in (find_contamination, remove_contamination):
        plan_tree = plan_of(operator(docs, benchmark(spark, [(1, QUESTION)]))).split(
            "\n\n"
        )[0]
        assert (plan_tree.count("EvalPython"), plan_tree.count("Exchange")) == (1, 0)
