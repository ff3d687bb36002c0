"""An exact Jaccard self-join on word shingles for clustering near-duplicate documents.

Pairs are found and verified with the count-vector R-tree in ``count_tree``. A corpus does not fit
in one tree, so shingle sets are first assigned to blocks such that every similar pair shares one:

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to match any other set. Counting only a fixed fraction
   of the hash space is enough to prune most sets.
3. Apply prefix filtering: with shingles ordered from rare to common, similar sets share a shingle
   in their prefixes. Each set is assigned to a block per prefix shingle, keyed by the first set
   that contains that shingle.
4. Self-join each block with a tree. Oversized blocks are split into chunks that share a pivot set.
   Sets connected to the pivot are already in one cluster, so only pairs involving the other sets
   are compared across chunks.

No step drops a pair that could match. Hot shingles are identified up front from a sample, which
only affects how they are partitioned and sorts them last. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunledger.llm.batches import map_slices
from sunledger.llm.bloom import BloomFilter, bloom_semi_join, bloom_anti_join
from sunledger.llm.components import connected_components
from sunledger.llm.count_tree import merge_similar_clusters
from sunledger.llm.frames import skewed_join
from sunledger.llm.shingles import (
    HotShingles,
    fingerprint,
    find_hot_shingles,
    count_shared_shingles,
    make_shingler,
)
from sunledger.workspace import materialise

# Fraction of the hash space counted in step 2, as a multiple of the allowed unique-shingle ratio.
_SCREENING_MARGIN = 1.5
# When sizing chunks, a set counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 8192
# Sample one in _SAMPLING_STEP sets. A shingle is hot once _HOT_IN_SAMPLE sampled sets contain it.
_SAMPLING_STEP, _HOT_IN_SAMPLE = 127, 8
_SET_KEYS = ["tag", "check"]


def find_near_duplicate_clusters(
    docs: DataFrame, width: int = 5, percent: int = 75, chunk_rows: int = 256
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each input row of ``doc_id, text``.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the smallest id in the connected component. Rows with a
    null id, null text or no words never match. Rows that share an id form a single graph node.
    Each task holds at most about two chunks of ``chunk_rows`` sets at a time. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select("doc_id", text.alias("text"))
    summaries = materialise(_summarise_sets(texts, width, percent))
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    distinct_sets = summaries.filter(is_matchable).groupBy(
        *_SET_KEYS, "size", "screened"
    )
    distinct_sets = materialise(distinct_sets.agg(F.min("doc_id").alias("node")))

    sample = (
        summaries.filter(col("hashes").isNotNull()).select("tag", "hashes").distinct()
    )
    hot_shingles = find_hot_shingles(sample, _HOT_IN_SAMPLE)
    candidates = materialise(
        _find_candidates(texts, distinct_sets, hot_shingles, width, percent)
    )
    shingle_sets = materialise(
        _build_shingle_sets(bloom_semi_join(texts, candidates, "doc_id"), width)
    )
    members = _assign_blocks(shingle_sets, hot_shingles, percent)
    components = connected_components(
        _links(shingle_sets, members, percent, chunk_rows)
    )

    clusters = distinct_sets.join(components, "node", "left")
    clusters = clusters.select(
        *_SET_KEYS, coalesce("component", "node").alias("component")
    )
    return summaries.join(clusters, _SET_KEYS, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_matchable, col("component"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Unmatched rows are kept. Rows that share an id are dropped only if all of them are duplicates.
    """
    clusters = find_near_duplicate_clusters(docs, width, percent)
    doc_components = clusters.groupBy("doc_id").agg(
        F.max("component_id").alias("component_id")
    )
    duplicates = doc_components.filter(col("component_id") < col("doc_id")).select(
        "doc_id"
    )
    return bloom_anti_join(docs, materialise(duplicates), "doc_id")


def _screening_prefix(shingles: np.ndarray, percent: int) -> np.ndarray:
    hash_fraction = _SCREENING_MARGIN * (100 - percent) / 100
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))
    return shingles[: np.searchsorted(shingles, max_hash, side="right")]


def _map_shingle_sets(
    texts: DataFrame, width: int, map_fn: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each text's shingles and return its fields alongside ``doc_id``."""
    shingler = make_shingler(width)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [map_fn(shingler(text)) for text in batch.to_pylist()], arrow_type
            )

    mapped = texts.select(
        "doc_id", map_slices(process_batches, col("text"), schema).alias("set")
    )
    return mapped.select("doc_id", "set.*")


def _summarise_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each text's set fingerprint and shingle counts, plus its hashes if it is sampled."""

    def summarise(shingles: np.ndarray) -> tuple:
        tag, checksum = fingerprint(shingles)
        hashes = None if checksum % _SAMPLING_STEP else shingles.view(np.int64)
        return (
            tag,
            checksum,
            len(shingles),
            len(_screening_prefix(shingles, percent)),
            hashes,
        )

    schema = "tag long, check long, size long, screened long, hashes array<long>"
    return _map_shingle_sets(texts, width, summarise, schema)


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def serialise(shingles: np.ndarray) -> tuple:
        return fingerprint(shingles)[0], len(shingles), shingles.tobytes()

    shingle_sets = _map_shingle_sets(
        texts, width, serialise, "tag long, size long, shingles binary"
    )
    return shingle_sets.withColumnRenamed("doc_id", "node")


def _find_candidates(
    texts: DataFrame,
    distinct_sets: DataFrame,
    hot_shingles: HotShingles,
    width: int,
    percent: int,
) -> DataFrame:
    """Return one representative ``doc_id`` for each set that could match a different set."""
    shingler = make_shingler(width)

    def extract_prefix(text: bytes) -> tuple[int, np.ndarray]:
        shingles = shingler(text)
        return fingerprint(shingles)[0], _screening_prefix(shingles, percent)

    total_shingles = distinct_sets.agg(F.sum("screened")).first()[0] or 0
    shared = count_shared_shingles(
        texts.select("text"), extract_prefix, total_shingles, hot_shingles
    )
    shared = shared.groupBy("tag").agg(F.sum("shingles").alias("shared"))
    unique_count = col("screened") - coalesce("shared", lit(0))
    is_candidate = 100 * (col("size") - unique_count) >= percent * col("size")
    return (
        distinct_sets.join(shared, "tag", "left")
        .filter(is_candidate)
        .select("node")
        .toDF("doc_id")
    )


def _assign_blocks(
    shingle_sets: DataFrame, hot_shingles: HotShingles, percent: int
) -> DataFrame:
    """Assign sets to blocks by prefix filtering and return ``block, tag, size``.

    Shingles are ordered by frequency (``holders``), then ``leader``. A match shares at least
    ``percent`` of the set, so at least that much of it sorts at or after the first shared shingle.
    """

    def deserialise(packed: bytes) -> tuple[int, np.ndarray]:
        shingles = np.frombuffer(packed, np.uint64)
        return fingerprint(shingles)[0], shingles

    total_shingles = shingle_sets.agg(F.sum("size")).first()[0] or 0
    suffix_window = Window.partitionBy("tag").orderBy(desc("holders"), desc("leader"))
    shared = count_shared_shingles(
        shingle_sets.select("shingles"), deserialise, total_shingles, hot_shingles
    )
    shared = shared.withColumn("behind", F.sum("shingles").over(suffix_window))
    suffix_sizes = shared.groupBy("tag", "leader").agg(F.max("behind").alias("behind"))
    set_sizes = shingle_sets.groupBy("tag").agg(F.min("size").alias("size"))
    prefixes = suffix_sizes.join(set_sizes, "tag").filter(
        100 * col("behind") >= percent * col("size")
    )
    return materialise(prefixes.select(col("leader").alias("block"), "tag", "size"))


def _chunk_count(chunk_rows: int, condition: Column) -> Column:
    row_weight = when(condition, 1 + col("size") / _SHINGLES_PER_ROW).otherwise(0)
    return ceil(F.sum(row_weight) / chunk_rows)


def _links(
    shingle_sets: DataFrame, members: DataFrame, percent: int, chunk_rows: int
) -> DataFrame:
    """Return ``node, root`` edges with the same connectivity as the similar pairs in all blocks."""
    blocks = members.groupBy("block").agg(
        count("*").alias("members"),
        _chunk_count(chunk_rows, lit(True)).alias("chunks"),
        F.min("tag").alias("pivot"),
    )
    assignments = skewed_join(members, blocks.filter(col("members") > 1), "block")
    is_pivot = col("tag") == col("pivot")
    all_chunk_ids = sequence(lit(0), col("chunks") - 1)
    tile_ids = when(is_pivot, all_chunk_ids).otherwise(array(pmod("tag", "chunks")))
    assignments = assignments.withColumn("core", is_pivot).withColumn(
        "tile", explode(tile_ids)
    )
    intra_chunk = materialise(_join_tiles(assignments, shingle_sets, percent))

    edges = intra_chunk.select("node", "root")
    oversized_blocks = intra_chunk.filter(col("chunks") > 1)
    if oversized_blocks.filter(~col("core")).isEmpty():
        return edges
    required_sets, _ = BloomFilter.of_keys(oversized_blocks, "tag").split(
        shingle_sets, "tag"
    )
    cross_chunk = _join_tiles(
        _remaining_tiles(oversized_blocks, chunk_rows), required_sets, percent
    )
    return edges.union(cross_chunk.select("node", "root"))


def _remaining_tiles(oversized_blocks: DataFrame, chunk_rows: int) -> DataFrame:
    """Build a tile for each pair of chunks in a block, unless both contain only ``core`` sets."""
    members = oversized_blocks.select("block", "tag", "size", "core").distinct()
    is_core = col("core")
    non_core_chunks = col("loose_chunks")
    blocks = members.groupBy("block").agg(
        _chunk_count(chunk_rows, ~is_core).alias("loose_chunks"),
        _chunk_count(chunk_rows, is_core).alias("core_chunks"),
    )
    assignments = skewed_join(members, blocks.filter(non_core_chunks > 0), "block")
    assignments = assignments.withColumn("chunks", non_core_chunks + col("core_chunks"))
    chunk_id = when(is_core, non_core_chunks + pmod("tag", "core_chunks")).otherwise(
        pmod("tag", non_core_chunks)
    )
    partner_ids = sequence(
        lit(0), when(is_core, non_core_chunks).otherwise(col("chunks")) - 1
    )
    tile_id = least(chunk_id, "partner") * col("chunks") + greatest(chunk_id, "partner")
    return assignments.withColumn("partner", explode(partner_ids)).withColumn(
        "tile", tile_id
    )


def _join_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Self-join each tile with an R-tree.

    ``core`` sets are treated as already connected, and the flag propagates to their whole cluster.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        is_core = tile["core"].to_numpy()
        shingles = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        initial_labels = np.where(is_core, is_core.argmax(), np.arange(len(tile)))
        labels = merge_similar_clusters(shingles, percent, initial_labels)
        joined = tile.select(["block", "chunks", "tag", "size", "node"])
        joined = joined.append_column("root", tile["node"].take(labels))
        return joined.append_column("core", pa.array(np.isin(labels, labels[is_core])))

    node_type = shingle_sets.schema["node"].dataType.simpleString()
    schema = f"block long, chunks long, tag long, size long, node {node_type}, root {node_type}, core boolean"
    tiles = assignments.select("block", "chunks", "tile", "tag", "core").join(
        shingle_sets, "tag"
    )
    return tiles.groupBy("block", "tile").applyInArrow(join_tile, schema)
