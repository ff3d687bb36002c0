"""Tests comparing WordPiece token counts with a greedy reference tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted

COUNT_COLUMNS = ("doc_id", "n_words", "n_tokens", "n_unknown")
WORDPIECE_SETS = st.sets(st.text("ab", min_size=1, max_size=5), max_size=14)


@settings(max_examples=400, deadline=None)
@given(
    WORDPIECE_SETS,
    WORDPIECE_SETS,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=1),
)
def test_automaton_counts_match_greedy_tokenizer(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word) == brute_force.count_wordpieces(
            word, initial_pieces, continuation_pieces
        )


def test_counts_tokens_with_text_file_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    automaton = read_word_pieces(str(tmp_path / "vocab.txt"))
    texts = ["abcdz", " abcdx,a\u00a0abcd! ", None, "", "a" + "b" * 200_000, "abcdz"]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens"), automaton
    )
    assert collect_sorted(counts_df, *COUNT_COLUMNS) == [
        (0, 1, 4, 0),
        (1, 5, 5, 2),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 200_001, 0),
        (5, 1, 4, 0),
    ]
    assert count_tokens(documents(spark, []), automaton).collect() == []


def test_counts_tokens_with_sentencepiece_vocabulary(spark):
    automaton = read_word_pieces(brute_force.tokenizer_file("piece_bpe_32k.model"))
    counts_df = count_tokens(
        documents(spark, ["The house, the world.", *EDGE_CASE_TEXTS]), automaton
    )
    plain_row, *edge_case_rows = collect_sorted(counts_df, *COUNT_COLUMNS)
    assert plain_row == (0, 6, 6, 0)
    assert all(
        n_unknown <= n_words <= n_tokens
        for _, n_words, n_tokens, n_unknown in edge_case_rows
    )
