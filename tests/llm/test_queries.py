"""Tests comparing each corpus job with a brute-force reference on the sample tables."""

import math
import random
import re
import string
import zlib
from collections import defaultdict
from functools import cache
from hashlib import sha256

import pytest
import sentencepiece

from sunledger.llm import queries
from sunledger.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import documents, sample_rows
from tests.support import collect_sorted, sample_data_dir


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return dict(sorted(sample_rows("documents", "doc_id", "text")))


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_url_verdicts(spark):
    assert collect_sorted(queries.url_verdicts(spark, sample_data_dir())) == sorted(
        (page_id, *brute_force.classify_url(url, queries.URL_RULES))
        for page_id, url in sample_rows("pages", "page_id", "url")
    )


def test_embedding_duplicates(spark):
    expected = brute_force.vector_links(
        sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_sorted(queries.embedding_duplicates(spark, sample_data_dir()))
        == expected
    )


def test_shingle_duplicates(spark, texts):
    result_df = queries.shingle_duplicates(spark, sample_data_dir())
    assert collect_sorted(result_df) == brute_force.cluster_by_shingles(texts)


def test_language_id_accuracy_on_held_out_documents(spark):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_data_dir()).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert len(rows) == len(labels)
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.99 * len(held_out)


def test_word_piece_counts(spark, texts):
    model = sentencepiece.SentencePieceProcessor(
        brute_force.tokenizer_file("piece_bpe_32k.model")
    )
    vocabulary = set(map(model.id_to_piece, range(len(model))))

    @cache
    def count_pieces(word: str) -> int:
        substrings = {
            word[start:end] for end in range(len(word) + 1) for start in range(end)
        }
        initial_pieces = {
            piece for piece in substrings if f"▁{piece}" in vocabulary
        } | set(word) & vocabulary
        return brute_force.count_wordpieces(
            word, initial_pieces, substrings & vocabulary
        )

    def compute_expected(text: str) -> tuple:
        counts = list(map(count_pieces, re.findall(r"[^\W_]+|\S", text)))
        return len(counts), sum(counts) + counts.count(0), counts.count(0)

    actual = collect_sorted(queries.word_piece_counts(spark, sample_data_dir()))
    assert actual == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_packed_sequences(spark, texts):
    packed_df = queries.packed_sequences(spark, sample_data_dir())
    expected = [
        (
            doc_id,
            piece_index,
            2048 * piece_index,
            len(ids),
            zlib.crc32(brute_force.pack_token_ids(ids)),
        )
        for doc_id, text in texts.items()
        for piece_index, ids in enumerate(brute_force.pieces(text, 2048))
    ]
    assert (
        collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        min_sequences
        <= packed_df.select("sequence_id").distinct().count()
        <= min_sequences + 1
    )


def test_document_licenses(spark, texts):
    license_markers = {
        "Apache-2.0": "Apache License",
        "MIT": "MIT License",
        "GPL-3.0": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "All-Rights-Reserved": "All rights reserved",
    }
    actual = collect_sorted(
        queries.document_licenses(spark, sample_data_dir()), "doc_id", "licenses"
    )
    assert {
        (doc_id, name) for doc_id, names in actual for name in names.split(",") if name
    } == {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, marker in license_markers.items()
        if marker in text
    }


def test_bpe_round_trip(spark, texts):
    def compute_expected(text: str) -> tuple:
        ids = brute_force.byte_encoding().encode_ordinary(text)
        return len(ids), digest(brute_force.pack_token_ids(ids)), digest(text.encode())

    result_df = queries.bpe_round_trip(spark, sample_data_dir())
    assert collect_sorted(result_df) == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_exact_duplicates(spark, texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text].append(doc_id)
    assert collect_sorted(queries.exact_duplicates(spark, sample_data_dir())) == [
        (
            doc_id,
            ids_by_text[text][-1],
            len(ids_by_text[text]),
            doc_id == ids_by_text[text][-1],
            digest(text.encode()),
        )
        for doc_id, text in texts.items()
    ]


def test_job_runs_from_cli(spark, texts, tmp_path):
    main(
        [
            "exact_duplicates",
            "--input",
            sample_data_dir(),
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "groups")).count() == len(texts)
