"""Tests for language identification, using synthetic languages that share an alphabet."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from sunledger.llm.language_id import (
    build_codewords,
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = [f"l{index}" for index in range(9)]


def make_sentence(language: str, seed: int, num_words: int = 25) -> str:
    language_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst") + language_rng.choice("aeiou")
        for _ in range(14)
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    labels = LANGUAGES * 20 + ["l0"] * 400
    rows = [
        (doc_id, make_sentence(label, doc_id), label)
        for doc_id, label in enumerate(labels)
    ]
    rows += [(None, "no id", "l1"), (900, None, "l2"), (901, "no label", None), rows[0]]
    return train_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows), "language"), 50
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codes = build_codewords(languages)
    assert all(
        2 * (left != right).sum() >= len(left) for left, right in combinations(codes, 2)
    )
    assert (np.abs(codes.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors(model):
    margins = 3 * model.codes
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(LANGUAGES)))


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rows = [
        (doc_id, make_sentence(label, 5000 + doc_id), "l3")
        for doc_id, label in enumerate(LANGUAGES * 10)
    ]
    docs = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows), "score", "record"
    )
    actual = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "ambiguous"
    )
    assert actual == [
        (doc_id, label, False) for doc_id, label in enumerate(LANGUAGES * 10)
    ]


def test_long_text_is_not_truncated(spark, model):
    text = make_sentence("l1", 1, 20_000) + " " + make_sentence("l2", 2, 60_000).upper()
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "l2"


def test_non_alphabetic_texts_are_undetermined_and_unknown_scripts_are_ambiguous(
    spark, model
):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS[:4], "日本語のテキストです", make_sentence("l4", 1)]
    )
    actual = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert actual[:4] == [(doc_id, "und", 0.0, False) for doc_id in range(4)]
    assert actual[4][1] in LANGUAGES and actual[4][3]
    assert collect_sorted(filter_identified_languages(docs, model), "doc_id") == [(5,)]
    scores = collect_sorted(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], ("und", 0.0, False)),
        (["b"], ("b", 1.0, False)),
        (["b", "a"], ("a", 0.5, True)),
    ],
)
def test_handles_empty_training_set_single_language_and_ties(spark, labels, expected):
    rows = [(doc_id, "same text", label) for doc_id, label in enumerate(labels)]
    trained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    result_df = identify_languages(documents(spark, ["same text"]), trained_model)
    assert collect_sorted(result_df, "lang_pred", "score", "ambiguous") == [expected]
    assert identify_languages(documents(spark, []), trained_model).count() == 0


@pytest.mark.parametrize("languages", [65, 200, 5000])
def test_codewords_for_many_languages_are_short_and_error_correcting(languages):
    codes = build_codewords(languages)
    assert codes.shape[1] == 11 * math.ceil(math.log2(languages))
    assert (codes[1:] != codes[0]).sum(axis=1).min() > codes.shape[1] / 4
    assert (np.abs(codes.sum(axis=0)) < languages).all()


def test_model_scales_to_200_languages(spark):
    labels = [f"l{index}" for index in range(200)]
    rows = [
        (doc_id, make_sentence(label, doc_id, 150), label)
        for doc_id, label in enumerate(labels * 4)
    ]
    trained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    holdout_df = documents(spark, [make_sentence(label, 9000, 80) for label in labels])
    actual = collect_sorted(
        identify_languages(holdout_df, trained_model), "doc_id", "lang_pred"
    )
    assert sum(labels[doc_id] == label for doc_id, label in actual) >= 198
    assert trained_model.ngram_weights.nbytes < 50e6


@pytest.mark.parametrize("others", [0, 3])
def test_filter_keeps_both_labels_for_same_language(spark, others):
    labels = ["l0", "l0-twin", *LANGUAGES[1 : others + 1]] * 60
    rows = [
        (doc_id, make_sentence(label[:2], doc_id), label)
        for doc_id, label in enumerate(labels)
    ]
    unlabelled_row = (-1, make_sentence("l0", 1), None)
    docs = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, [*rows, unlabelled_row]), "prediction"
    )
    actual = collect_sorted(
        filter_identified_languages(docs, train_language_model(docs)), "doc_id", "lang"
    )
    assert actual[0][1].startswith("l0") and actual[1:] == list(enumerate(labels))


def test_filter_keeps_both_labels_for_same_language_with_large_alphabet(spark):
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(3000)]
    weights = [1 / rank for rank in range(1, 3001)]
    texts = ["".join(rng.choices(alphabet, weights, k=2000)) for _ in range(300)]
    docs = make_df(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)],
    )
    assert (
        filter_identified_languages(docs, train_language_model(docs, 100)).count()
        == 300
    )


def test_training_and_decoding_match_reference_implementation(spark):
    labels = LANGUAGES[:4] * 6
    rows = [
        (doc_id, make_sentence(label, doc_id, 1 + doc_id), label)
        for doc_id, label in enumerate(labels)
    ]
    texts = [
        f"{make_sentence(a, 50, 3)}, {make_sentence(b, 51, 2).upper()}"
        for a, b in pairwise(labels)
    ]
    texts += [make_sentence("l1", 52, 90) + make_sentence("l2", 53, 80)]
    trained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    result_df = identify_languages(documents(spark, texts), trained_model)
    expected = brute_force.languages([row[1:] for row in rows], texts)
    assert collect_sorted(result_df, "doc_id", "lang_pred", "score") == [
        (doc_id, label, pytest.approx(score, abs=1e-4))
        for doc_id, (label, score) in enumerate(expected)
    ]
