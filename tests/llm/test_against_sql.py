"""Compare corpus jobs with their SQL equivalents on sample data and synthetic edge cases."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.llm import queries, sql_statements
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, words
from tests.support import assert_same_rows, sample_data_dir

SQL_BY_QUERY = {
    queries.url_verdicts: sql_statements.URL_VERDICTS_SQL,
    queries.exact_duplicates: sql_statements.EXACT_DUPLICATES_SQL,
    queries.shingle_duplicates: sql_statements.SHINGLE_DUPLICATES_SQL,
    queries.embedding_duplicates: sql_statements.EMBEDDING_DUPLICATES_SQL,
    queries.spelling_groups: sql_statements.SPELLING_GROUPS_SQL,
    queries.benchmark_overlap: sql_statements.BENCHMARK_OVERLAP_SQL,
    queries.benchmark_matches: sql_statements.BENCHMARK_MATCHES_SQL,
}


def make_edge_case_pages() -> pa.Table:
    hosts = ["Example.ORG", "a.example.org", "myexample.org", "org"]
    hosts += ["x.com", "x.com:80", "É.com", ""]
    paths = ["", "/", "/es", "/es/a", "/ES/", "/en/12?q=/de/"]
    paths += ["/fr/#top", "/de/", "?u=ftp://a.org/"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths] + [
        None,
        "",
        "a.org/",
    ]
    return pa.table({"page_id": range(len(urls)), "url": urls})


def make_edge_case_documents() -> pa.Table:
    texts = [replace_random_words(words(80, 1), seed % 5, seed) for seed in range(40)]
    texts += [words(200, 2)[start : start + 80] for start in range(0, 120, 9)]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One two", " one\vTWO"]
    )
    texts += ["Colour colour COLOUR color " * 3, "Élève élève-élèves×2 " * 3]
    return pa.table({"doc_id": range(len(texts)), "text": texts})


def make_edge_case_benchmark() -> pa.Table:
    texts = [" ".join(words(80, 1)[start : start + 25]) for start in range(0, 60, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        "one, two",
        "ONE TWO",
        "two",
        " ".join(words(200, 2)[70:79]),
    ]
    return pa.table({"item_id": range(len(texts)), "text": texts})


def make_edge_case_embeddings() -> pa.Table:
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.standard_normal((20, 16)), 6, axis=0)
    vectors = (centroids + 0.27 * rng.standard_normal(centroids.shape)).tolist()
    vectors += 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 2.0],
    ]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": [None, None, 2, 2, *[1] * (len(vectors) - 4)],
        }
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory) -> Path:
    if request.param == "sample":
        return Path(sample_data_dir())
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(make_edge_case_pages(), corpus_dir / "pages.parquet")
    pq.write_table(make_edge_case_documents(), corpus_dir / "documents.parquet")
    pq.write_table(make_edge_case_embeddings(), corpus_dir / "embeddings.parquet")
    pq.write_table(make_edge_case_benchmark(), corpus_dir / "benchmark.parquet")
    return corpus_dir


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for name in ("pages", "documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[job]).to_arrow_table()
    assert_same_rows(job(spark, str(folder)).toArrow(), expected)
