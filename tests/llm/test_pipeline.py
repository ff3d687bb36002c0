"""Tests for the pipeline stages from documents to packed sequences. The test password is fake."""

import zlib

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, sample_rows, with_conflicting_columns
from tests.support import read_csv_rows, make_df, collect_sorted, sample_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build 8 clean documents, an exact and a near duplicate, 1 with a secret and 3 without letters."""
    words_by_lang = {}
    for text, lang in sample_rows("documents", "text", "lang"):
        words_by_lang.setdefault(lang, []).extend(
            word for word in text.split() if word.isalpha()
        )
    clean_docs = [
        (" ".join(words[start:3000:10]), lang)
        for lang, words in sorted(words_by_lang.items())
        for start in range(2)
    ]
    secret_text = (
        " ".join(words_by_lang["en"][5:3000:10]) + " password=made-up-for-the-test"
    )
    dirty_docs = [
        clean_docs[0],
        (clean_docs[1][0] + " more", None),
        (secret_text, "en"),
    ]
    dirty_docs += [("12 34", "en"), ("", None), (None, None)]
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(clean_docs + dirty_docs)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]])


def test_each_stage_keeps_expected_documents_and_preserves_schema(spark, corpus):
    docs = input_df = with_conflicting_columns(
        corpus, "score", "digest", "secrets", "length_before"
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10],
        "exact_dedup": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
        "ngram_jaccard_join": [1, 2, 3, 4, 5, 6, 7, 8, 10],
        "secret_scan": [1, 2, 3, 4, 5, 6, 7, 8, 10],
    }
    (redacted,) = docs.exceptAll(input_df).collect()
    assert redacted.text.endswith(" password=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )


def test_run_packs_documents_that_pass_all_filters(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted(packed_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, 7, 8, 10)
    ]


def test_run_handles_empty_corpus(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [4, 5, 6, 7, 8, 20, 21, 21, None]),
        ("exact_dedup", [1, 2, 3, 4, 5, 6, 7, 8, 20, 21, None]),
        ("ngram_jaccard_join", [*range(9), 20, 21, 21, None]),
        ("secret_scan", [*range(9), 20, 21, 21, None]),
        ("best_fit_packing", [*range(9), 20, 21, 21, None]),
    ],
)
def test_stage_handles_null_empty_very_long_and_duplicate_rows(spark, name, expected):
    long_text = " ".join(f"word{i}" for i in range(150_000))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "twice"),
        (21, "twice"),
        (None, "no id"),
    ]
    rows = [(doc_id, text, "en") for doc_id, text in texts]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs, "row", "length"), ""
    )
    per_doc_df = (
        result_df.filter("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert [doc_id for (doc_id,) in collect_sorted(per_doc_df, "doc_id")] == expected


def test_language_filter_keeps_language_with_two_labels(spark):
    docs = spark.read.parquet(f"{sample_data_dir()}/documents.parquet")
    relabel_expr = "if(lang = 'en' AND doc_id % 2 = 0, 'en-US', lang) AS lang"
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.selectExpr("doc_id", "text", relabel_expr), ""
    )
    assert (
        filtered_df.filter("lang LIKE 'en%'").count()
        >= 0.99 * docs.filter("lang = 'en'").count()
    )


def test_language_filter_drops_texts_in_unlabelled_scripts(spark):
    unknown_script_texts = [
        "Вчера вечером мы долго гуляли по старому городу.",
        "昨日の夜、私たちは古い町を散歩しました。",
    ]
    unlabelled_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(-1, text, None, None, len(text)) for text in unknown_script_texts],
    )
    docs = spark.read.parquet(f"{sample_data_dir()}/documents.parquet")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.unionByName(unlabelled_df), ""
    )
    assert collect_sorted(filtered_df, "doc_id") == collect_sorted(docs, "doc_id")


def test_cli_writes_training_data_and_dropped_documents(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "in/documents.parquet"))
    corpus_pipeline.main(
        ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    )

    def read_output(name, *columns):
        return collect_sorted(
            spark.read.parquet(str(tmp_path / f"out/{name}.parquet")), *columns
        )

    texts = dict(read_output("documents", "doc_id", "text"))
    sequences = dict(read_output("sequences", "sequence_id", "token_ids"))
    manifest = read_output(
        "manifest", "doc_id", "piece", "sequence_id", "offset", "length", "ids_crc32"
    )
    assert {entry[0] for entry in manifest} == set(texts) and texts[10].endswith(
        "[SECRET]"
    )
    for doc_id, piece, sequence_id, offset, length, checksum in manifest:
        packed_ids = sequences[sequence_id][4 * offset : 4 * (offset + length)]
        assert packed_ids == brute_force.pack_token_ids(
            brute_force.pieces(texts[doc_id], 2048)[piece]
        )
        assert zlib.crc32(packed_ids) == checksum

    expected_dropped = [(0, "exact_dedup"), (9, "ngram_jaccard_join")]
    expected_dropped += [(doc_id, "language_id") for doc_id in (11, 12, 13)]
    assert read_output("dropped", "doc_id", "stage") == expected_dropped
    assert all(reason for (reason,) in read_output("dropped", "reason"))
    assert ["language_id", "en", "5", "4"] in read_csv_rows(
        tmp_path / "out/stage_counts"
    )
