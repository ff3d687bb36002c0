"""Detect and remove passages in training documents that overlap with benchmark items.

The items are indexed in a broadcast suffix automaton, and every document is streamed through it.
A match counts once it reaches a minimum length or covers a given fraction of its item. Documents
are not shuffled. A benchmark too large to broadcast is processed in blocks, one pass per block;
only the results for contaminated documents are carried over to the next pass.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    sha2,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from sunledger.llm.batches import share, slice_bounds
from sunledger.llm.frames import (
    clean_text,
    evaluate_once,
    skewed_join,
    unique_column_name,
    with_struct_fields,
)
from sunledger.llm.suffix_automaton import SuffixAutomaton
from sunledger.llm.terms import ItemBlock, iter_item_blocks, split_terms
from sunledger.workspace import materialise


class _BenchmarkIndex(NamedTuple):
    item_ids: list
    vocabulary: pa.Array
    automaton: SuffixAutomaton


_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int | None = None,
) -> DataFrame:
    """Add columns describing each ``text``'s overlap with benchmark ``items`` (``item_id, text``).

    A word sequence matches if it also occurs in an item and either is at least ``min_words`` long
    or covers ``min_coverage`` of that item's words. Words are defined by the ``terms`` module.

    - ``n_words`` and ``n_hit``: the total and matched word counts.
    - ``item_ids``: the distinct ids of the matching items, as sorted strings.
    - ``spans``: each contiguous span of matched words, as ``first_word, end_word`` and as UTF-8
      offsets ``first_byte, end_byte``. Both ranges are zero-based and end-exclusive.

    Null or empty text has no words, and an item without words never matches. Items with a null id
    match but are not listed. All items that share a matched sequence are listed. Duplicate items
    count once, and duplicate documents get identical results. Texts of any length are scanned in
    full, using memory proportional to their size. Existing columns with these names are
    overwritten, and empty input gives empty output. For ``block_bytes``, see ``iter_item_blocks``.
    """
    overlap_col = unique_column_name(docs, "finding")
    annotated = _with_overlap(
        docs, overlap_col, items, min_words, min_coverage, block_bytes
    )
    return with_struct_fields(annotated, col(overlap_col)).drop(overlap_col)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    marker: str = "[REMOVED]",
    block_bytes: int | None = None,
) -> DataFrame:
    """Replace each span of ``text`` detected by ``find_contamination`` with ``marker``.

    Rows whose fraction of matched words exceeds ``max_hit_share`` are dropped instead. All columns
    are preserved. Rows without a match, including those with null or empty text, are unchanged.
    Rows are not deduplicated, and empty input gives empty output.
    """
    overlap_col = unique_column_name(docs, "finding")
    annotated = _with_overlap(
        docs, overlap_col, items, min_words, min_coverage, block_bytes
    )
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the scan UDF.
    annotated = annotated.withColumn(overlap_col, explode(array(overlap_col)))
    overlap = col(overlap_col)
    spans = overlap["spans"]

    def redact_spans(text: Column) -> Column:
        starts = array_prepend(spans["end_byte"], 0)
        ends = array_append(spans["first_byte"], octet_length(text))
        segments = zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), marker)

    redacted_text = evaluate_once(clean_text("text").cast("binary"), redact_spans)
    return (
        annotated.filter(overlap["n_hit"] <= max_hit_share * overlap["n_words"])
        .withColumn(
            "text", when(overlap["n_hit"] > 0, redacted_text).otherwise(col("text"))
        )
        .drop(overlap_col)
    )


def _with_overlap(
    docs: DataFrame,
    overlap_col: str,
    items: DataFrame,
    min_words: int,
    min_coverage: float,
    block_bytes: int | None,
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    digest_col = unique_column_name(docs, "digest")
    annotated = None
    hashed_docs = docs.withColumn(digest_col, sha2(clean_text("text"), 256))
    normalised_items = items.withColumn("item_id", col("item_id").cast("string"))
    for block in iter_item_blocks(normalised_items, block_bytes):
        if annotated is None:
            scan_input = hashed_docs.withColumn(
                overlap_col, lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
            )
        else:
            hits = (
                annotated.filter(col(overlap_col)["n_hit"] > 0)
                .select(digest_col, overlap_col)
                .distinct()
            )
            scan_input = skewed_join(hashed_docs, materialise(hits), digest_col, "left")
        index = share(docs.sparkSession, _index(block, min_words, min_coverage))
        annotated = scan_input.withColumn(overlap_col, _scan(index, col(overlap_col)))
    return annotated.drop(digest_col)


def _index(block: ItemBlock, min_words: int, min_coverage: float) -> _BenchmarkIndex:
    coverage = Fraction(str(min_coverage))
    min_match_lengths = [
        min(min_words, math.ceil(coverage * len(words))) for words in block.terms
    ]
    automaton = SuffixAutomaton(block.terms, min_match_lengths, len(block.vocabulary))
    return _BenchmarkIndex(block.ids, block.vocabulary, automaton)


def _scan(index: Broadcast, prior_overlap: Column) -> Column:
    """Match each text against one block of items and merge the result with ``prior_overlap``."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, prior in batches:
            for bounds in slice_bounds(texts):
                overlaps = _find_overlaps(
                    index.value, texts[bounds], prior[bounds].to_pylist()
                )
                yield pa.array(overlaps, _OVERLAP_TYPE)

    return arrow_udf(scan, from_arrow_type(_OVERLAP_TYPE))(
        clean_text("text"), prior_overlap
    )


def _find_overlaps(
    index: _BenchmarkIndex, texts: pa.Array, prior_overlaps: list[dict | None]
) -> list[dict]:
    terms = split_terms(texts)
    overlaps = [
        prior or {"n_words": n_words, "n_hit": 0, "item_ids": [], "spans": []}
        for prior, n_words in zip(
            prior_overlaps, np.diff(terms.first_terms).tolist(), strict=True
        )
    ]
    text_offsets = terms.first_terms.tolist()
    matches = index.automaton.matches(
        terms.numbers_in(index.vocabulary), terms.first_terms
    )
    for row, row_matches in groupby(
        matches, lambda match: bisect_right(text_offsets, match[0]) - 1
    ):
        first_indices, last_indices, windows = np.fromiter(row_matches, (np.int64, 3)).T
        word_ranges = np.array([first_indices, last_indices + 1]) - text_offsets[row]
        byte_ranges = (
            np.array([terms.starts[first_indices], terms.ends[last_indices]])
            - terms.first_bytes[row]
        )
        overlap = overlaps[row]
        prior_spans = [list(span.values()) for span in overlap["spans"]]
        spans = _merge_spans(
            np.vstack([np.vstack([word_ranges, byte_ranges]).T, *prior_spans])
        ).tolist()
        item_ids = {
            index.item_ids[item]
            for item in index.automaton.items_with(set(windows.tolist()))
        }
        overlap.update(
            n_hit=sum(end - start for start, end, _, _ in spans),
            item_ids=sorted(item_ids.union(overlap["item_ids"]) - {None}),
            spans=[dict(zip(_SPAN_FIELDS, span, strict=True)) for span in spans],
        )
    return overlaps


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans (rows of ``_SPAN_FIELDS``) and merge any that are adjacent or overlapping."""
    spans = spans[np.argsort(spans[:, 0])]
    running_max_end = np.maximum.accumulate(spans[:, 1])
    group_starts = np.flatnonzero(np.append(True, spans[1:, 0] > running_max_end[:-1]))
    merged = np.maximum.reduceat(spans, group_starts)
    merged[:, ::2] = spans[group_starts, ::2]
    return merged
