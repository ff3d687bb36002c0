"""Exact deduplication in two passes over text digests.

The first pass builds a Bloom filter of potentially duplicated digests. In the second, only rows
that match the filter are shuffled and grouped; all others are unique and skip the shuffle.

Texts are compared without normalisation, and null is treated as empty. Among duplicates, the row
with the largest ``doc_id`` is kept; null ids rank lowest. Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    sha2,
    struct,
    unhex,
)

from sunledger.llm.bloom import BloomFilter
from sunledger.llm.frames import skewed_join
from sunledger.workspace import materialise


def _digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    ``kept`` is true when ``doc_id`` equals ``keep_id``, so it is set on every copy of the retained
    row. The digest covers the full text regardless of length. Other columns are ignored.
    """
    digests = materialise(docs.select("doc_id", _digest()))
    candidates, unique = BloomFilter.of_repeats(digests, "digest").split(
        digests, "digest"
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(skewed_join(candidates, groups, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per distinct text, with all columns, even if entire rows are equal."""
    bloom = BloomFilter.of_repeats(materialise(docs.select(_digest())), "digest")
    candidates, unique = bloom.split(
        docs.select(struct("*").alias("row"), _digest()), "digest"
    )
    # Wrap the id in a struct so that max_by ranks a null id lowest instead of skipping it.
    deduped = candidates.groupBy("digest").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique.unionByName(deduped).select("row.*")
