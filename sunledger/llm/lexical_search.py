"""Exact BM25 ranking of all documents for each query item, using integer arithmetic.

A single pass over the texts stores each document's length and term frequencies for the query
terms. Corpus statistics are aggregated from those vectors. Each task then indexes its vectors in
trees of bounded size, searches them for each item, and emits only its local top-k documents.
Neither texts nor vectors are shuffled, so frequent terms and duplicate documents cause no skew.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sunledger.llm.batches import share, slice_bounds
from sunledger.llm.document_tree import DocumentTree, TopDocuments, Query
from sunledger.llm.frames import clean_text
from sunledger.llm.terms import (
    UNKNOWN_TERM_ID,
    ItemBlock,
    iter_item_blocks,
    split_terms,
)
from sunledger.operators.joins import stack
from sunledger.schemas import LONG, make_schema
from sunledger.workspace import materialise

# Tree size limits: the approximate number of distinct terms across the items that share a tree, and
# the number of cells in its document-term matrix, which determines how many documents it holds.
_TERMS_PER_TREE = 4096
_COUNTS_PER_TREE = 1 << 23


class _QueryGroup(NamedTuple):
    """The terms (most frequent first) and queries of items that share the same trees."""

    terms: np.ndarray
    queries: dict[int, Query]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    ``docs`` has an integer ``doc_id`` and a ``text``; ``items`` has ``item_id`` and ``text``. Given
    N documents with at least one term, L terms in total, document length n and floor division
    ``div``:

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        m      = 100 - b_percent + (b_percent * n * N) div L
        score  = sum of weight * ((10 ** 9 * tf) div (1000 * tf + k1_tenths * m))

    The sum is over the item's terms, including repeats. Ties are broken by ascending ``doc_id``.
    Texts are never truncated, and a null or empty text has no terms. ``docs`` is not deduplicated,
    so a duplicate row may be returned twice; a row with a null id contributes to the statistics
    but is never returned. Each distinct row of ``items`` is ranked once, even if its id is null or
    not unique. Other columns are ignored, and empty input gives an empty result. For
    ``block_bytes``, see ``iter_item_blocks``.
    """
    if top < 1 or k1_tenths < 1 or not 0 <= b_percent < 100:
        raise ValueError(
            "top and k1_tenths must be at least 1, and b_percent from 0 to 99"
        )
    rankings = []
    for block in iter_item_blocks(items, block_bytes):
        vectors = materialise(_build_term_vectors(docs, block.vocabulary))
        num_docs, total_terms = vectors.agg(count("*"), F.sum("length")).first()
        groups = _build_query_groups(
            block, _document_frequencies(vectors, block), num_docs
        )

        length_penalty = expr(
            f"({b_percent * num_docs}BD * length) div {total_terms or 1}"
        )
        norm = k1_tenths * (100 - b_percent + length_penalty)
        # Sort so that each tree holds documents of similar length, which tightens its score bounds.
        candidates = (
            vectors.filter(col("doc_id").isNotNull() & (size("terms") > 0))
            .select("doc_id", "terms", "counts", norm.alias("norm"))
            .sortWithinPartitions("norm")
        )
        local_top_docs = _top_documents_per_partition(
            candidates, groups, block.ids, items.schema["item_id"].dataType, top
        )
        rank_window = Window.partitionBy("item").orderBy(desc("score"), "doc_id")
        ranked = local_top_docs.withColumn(
            "rank", row_number().over(rank_window)
        ).filter(col("rank") <= top)
        rankings.append(ranked.select("item_id", "rank", "doc_id", "score"))
    return stack(*rankings)


def _build_term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``length``, in-vocabulary ``terms`` and their ``counts`` per document with any term."""
    shared_vocabulary = share(docs.sparkSession, vocabulary)

    def vectorise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = split_terms(batch["text"])
        term_ids = terms.numbers_in(shared_vocabulary.value)
        lengths = np.diff(terms.first_terms)
        row_keys = np.arange(len(batch) + 1) << 32
        row_term_keys = np.repeat(row_keys[:-1], lengths) + term_ids
        row_term_keys, counts = np.unique(
            row_term_keys[term_ids != UNKNOWN_TERM_ID], return_counts=True
        )
        offsets = np.searchsorted(row_term_keys, row_keys).astype(np.int32)
        columns = {
            "doc_id": batch["doc_id"],
            "length": lengths,
            "terms": pa.ListArray.from_arrays(offsets, row_term_keys.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
        return pa.record_batch(columns).filter(lengths > 0)

    def vectorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            vectorise_batch(batch[bounds])
            for batch in batches
            for bounds in slice_bounds(batch["text"])
        )

    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    return texts.mapInArrow(
        vectorise_partition,
        "doc_id long, length long, terms array<int>, counts array<int>",
    )


def _document_frequencies(vectors: DataFrame, block: ItemBlock) -> np.ndarray:
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(len(block.vocabulary), np.int64)
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return frequencies


def _build_query_groups(
    block: ItemBlock, frequencies: np.ndarray, num_docs: int
) -> list[_QueryGroup]:
    """Group the items' queries, dropping terms that cannot contribute to a score."""
    idf_ratios = (2 * num_docs + 2) / (2 * frequencies + 1)
    weights = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
    )
    affects_score = (weights > 0) & (frequencies > 0)
    item_groups: list[tuple[set[int], dict[int, np.ndarray]]] = []
    for item, terms in enumerate(block.terms):
        terms = terms[affects_score[terms]]
        if item_terms := set(terms.tolist()):
            if (
                not item_groups
                or len(item_groups[-1][0]) + len(item_terms - item_groups[-1][0])
                > _TERMS_PER_TREE
            ):
                item_groups.append((set(), {}))
            item_groups[-1][0].update(item_terms)
            item_groups[-1][1][item] = terms

    groups = []
    column_indices = np.zeros(len(weights), np.int64)
    for group_terms, terms_by_item in item_groups:
        sorted_terms = np.array(
            sorted(group_terms, key=lambda term: (-frequencies[term], term))
        )
        column_indices[sorted_terms] = np.arange(len(group_terms))
        queries = {}
        for item, terms in terms_by_item.items():
            unique_terms, term_counts = np.unique(terms, return_counts=True)
            queries[item] = Query(
                column_indices[unique_terms], weights[unique_terms] * term_counts
            )
        groups.append(_QueryGroup(sorted_terms, queries))
    return groups


def _build_trees(vectors: pa.RecordBatch, terms: np.ndarray) -> Iterator[DocumentTree]:
    """Yield trees that together index all the vectors, restricted to ``terms``."""
    docs_per_tree = max(1, _COUNTS_PER_TREE // len(terms))
    for start in range(0, len(vectors), docs_per_tree):
        chunk = vectors.slice(start, docs_per_tree)
        column_indices = pc.index_in(
            chunk["terms"].flatten(), pa.array(terms, pa.int32())
        )
        column_indices = column_indices.fill_null(UNKNOWN_TERM_ID).to_numpy()
        values = chunk["counts"].flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(chunk)), chunk["terms"].value_lengths())
        is_query_term = column_indices != UNKNOWN_TERM_ID
        counts = np.zeros((len(chunk), len(terms)), np.min_scalar_type(values.max()))
        counts[row_indices[is_query_term], column_indices[is_query_term]] = values[
            is_query_term
        ]
        yield DocumentTree(chunk["doc_id"].to_numpy(), counts, chunk["norm"].to_numpy())


def _top_documents_per_partition(
    candidates: DataFrame,
    groups: list[_QueryGroup],
    item_ids: list,
    id_type: DataType,
    top: int,
) -> DataFrame:
    """Return each item's top documents per partition. The running top-k prunes later trees."""
    ids = pa.array(item_ids, to_arrow_type(id_type))
    shared_queries = share(candidates.sparkSession, (groups, ids))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids = shared_queries.value
        top_docs_by_item = {
            item: TopDocuments(top) for group in groups for item in group.queries
        }
        for vectors in batches:
            for group in groups:
                for tree in _build_trees(vectors, group.terms):
                    for item, query in group.queries.items():
                        tree.search(query, top_docs_by_item[item])
        for group in groups:
            results = [top_docs_by_item[item] for item in group.queries]
            items = np.repeat(
                list(group.queries), [len(result.scores) for result in results]
            )
            yield pa.record_batch(
                {
                    "item": items,
                    "item_id": ids.take(items),
                    "doc_id": np.concatenate([result.doc_ids for result in results]),
                    "score": np.concatenate([result.scores for result in results]),
                }
            )

    output_schema = make_schema(item=LONG, item_id=id_type, doc_id=LONG, score=LONG)
    return candidates.mapInArrow(search_partition, output_schema)
