"""One job per corpus operator, each run over the full tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size

from sunledger.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from sunledger.llm.decontamination import find_contamination, remove_contamination
from sunledger.llm.embedding_dedup import find_near_duplicate_vectors
from sunledger.llm.exact_dedup import find_exact_duplicates
from sunledger.llm.jaccard_join import find_near_duplicate_clusters
from sunledger.llm.language_id import identify_languages, train_language_model
from sunledger.llm.lexical_search import rank_documents
from sunledger.llm.license_scan import scan_licenses
from sunledger.llm.packing import pack_pieces
from sunledger.llm.pieces import tokenize_into_pieces
from sunledger.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_word_occurrences,
)
from sunledger.llm.token_counts import count_tokens, read_word_pieces
from sunledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from sunledger.session import ensure_parallelism

SEQUENCE_TOKENS = 2048

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, input_dir).select("doc_id", "text")
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``; allow unmatched pages."""
    return apply_url_rules(
        read_corpus_table(spark, input_dir, "pages"),
        create_rule_table(spark, URL_RULES),
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.93; mark one per cluster as kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings"), threshold=0.93
    )


def shingle_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_clusters(
        _read_texts(spark, input_dir), width=5, percent=75
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(
        read_corpus_table(spark, input_dir).filter(~is_held_out)
    )
    predictions = identify_languages(_read_texts(spark, input_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def word_piece_counts(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, using a 32k vocabulary."""
    automaton = read_word_pieces(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(_read_texts(spark, input_dir), automaton).drop("text")


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document piece's position in a packed sequence and a checksum of its token ids.

    ``with_ids`` retains the ``token_ids`` column, which adds it to the shuffle.
    """
    tokenizer_path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    with_checksum = pieces.withColumn("ids_crc32", crc32("token_ids"))
    return pack_pieces(
        with_checksum if with_ids else with_checksum.drop("token_ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-two-fit bin packing."""
    return build_packing_manifest(_read_texts(spark, input_dir), tokenizer_dir)


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("unmatched_sentences", ",").alias("unmatched_sentences"),
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both outputs."""
    ranks = read_ranks(_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    encoded = encode_texts(_read_texts(spark, input_dir), ranks).select(
        "doc_id", "token_ids"
    )
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus_table(spark, input_dir))


def spelling_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the corpus's spelling variants under forms that are at least twice as frequent."""
    return group_variants(
        count_words(extract_word_occurrences(_read_texts(spark, input_dir)))
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    items = read_corpus_table(spark, input_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, input_dir), items, min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def decontaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove benchmark passages from documents, dropping documents that are mostly contaminated."""
    items = read_corpus_table(spark, input_dir, "benchmark")
    return remove_contamination(
        ensure_parallelism(read_corpus_table(spark, input_dir)), items
    )


def benchmark_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = read_corpus_table(spark, input_dir, "benchmark")
    return rank_documents(
        _read_texts(spark, input_dir), items, top=10, k1_tenths=8, b_percent=75
    )
