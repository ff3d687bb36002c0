"""Near-duplicate vector detection using random-hyperplane LSH and exact cosine similarity.

Identical vectors are deduplicated first. In each hash table, a vector is bucketed by its sign bits
on a few hyperplanes; the numbers of tables and planes depend on how many vectors share its label. A
bucket forms one tile, or one tile per pair of chunks if it is oversized. A pair of vectors is
counted only in the first table in which it collides.

Tiles are filtered in three passes. Only a sketch of 256 extra sign bits is shuffled to every tile.
Signatures from earlier tables are joined to rows with a close enough sketch, and full vectors only
to those whose pair collides for the first time. A matrix product then gives the exact cosine
similarities. Tasks emit link counts and a spanning forest, so the pairs are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    posexplode_outer,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sunledger.llm.batches import to_binary_array, flat_bytes
from sunledger.llm.components import connected_components
from sunledger.llm.frames import skewed_join, with_struct_fields
from sunledger.operators.joins import join_summary
from sunledger.workspace import materialise

_MIN_PLANES = 6
_VECTORS_PER_BUCKET = 256
_SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketch filter rather than the hash tables.
_SKETCH_SHARE = 0.01
_GROUP_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_GROUP_KEYS, "table", "signs"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


class Hyperplanes(NamedTuple):
    """Random hyperplanes for several hash tables, reproducible in any task from the seed."""

    planes: int
    tables: int
    seed: int

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of each unit vector, packed into one integer per table."""
        rng = np.random.default_rng(self.seed)
        signs = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            is_positive = (
                vectors @ rng.standard_normal((vectors.shape[1], self.planes)) > 0
            )
            signs[:, table] = is_positive @ (1 << np.arange(self.planes))
        return signs.astype(np.int32)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's sign bits on a separate set of planes, packed into bytes."""
        rng = np.random.default_rng([self.seed, 1])
        return np.packbits(
            vectors @ rng.standard_normal((vectors.shape[1], _SKETCH_BITS)) > 0, 1
        )


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the planes per table and the table count for a self-join of ``n_vectors`` vectors.

    More planes keep buckets small as the input grows. The table count keeps the false-negative rate
    at the threshold below ``miss_rate`` for any input size; closer pairs are missed far less often.
    """
    planes = max(_MIN_PLANES, (n_vectors // _VECTORS_PER_BUCKET).bit_length())
    p_miss = 1 - (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(miss_rate) / math.log(p_miss)) if p_miss else 1


def sketch_radius(threshold: float, miss_rate: float) -> int:
    """Return the Hamming radius that misses at most ``miss_rate`` of the pairs at the threshold."""
    p_flip, tail = math.acos(threshold) / math.pi, 0.0
    for bits in range(_SKETCH_BITS, 0, -1):
        tail += (
            math.comb(_SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (_SKETCH_BITS - bits)
        )
        if tail > miss_rate:
            return bits
    return 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-5,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Two vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. A row has no links if its id, label or vector is null, or if
    the vector is zero or has a null or non-finite element. Duplicate rows are linked to each other,
    and rows that share an id are one graph node. No task compares more than about ``tile_rows`` by
    ``tile_rows`` vectors. Other columns are ignored, and empty input gives an empty result.
    """
    rows = embeddings.select(
        "vec_id", "label", "embedding", _fingerprint().alias("fingerprint")
    )
    valid = rows.filter(col("fingerprint").isNotNull())
    distinct = valid.groupBy("fingerprint", "label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct = materialise(distinct.withColumn("dimensions", size("embedding")))

    sizes = (
        distinct.groupBy(_GROUP_KEYS)
        .agg(count("*").alias("peers"))
        .filter(col("peers") > 1)
    )
    hashes = _compute_lsh_hashes(threshold, miss_rate * (1 - _SKETCH_SHARE), seed)
    hashed = with_struct_fields(join_summary(distinct, sizes, _GROUP_KEYS), hashes)
    hashed = materialise(
        hashed.select("fingerprint", *_GROUP_KEYS, "signature", "sketch")
    )

    sketch_filter = partial(
        _filter_by_sketch, sketch_radius(threshold, miss_rate * _SKETCH_SHARE)
    )
    tiles = _tiles(hashed, tile_rows)
    candidates = _map_tiles(tiles, sketch_filter, tiles.schema)
    candidates = candidates.join(
        hashed.select("fingerprint", "signature"), "fingerprint"
    )
    candidates = candidates.withColumn(
        "signature", F.slice("signature", 1, col("table"))
    )
    to_verify = _map_tiles(candidates, sketch_filter, candidates.schema).drop("sketch")
    vectors = distinct.select("fingerprint", "node", "copies", "embedding")
    id_type = distinct.schema["node"].dataType.simpleString()
    schema = f"fingerprint binary, node {id_type}, root {id_type}, links long"
    compare = partial(_compare_vectors, threshold)
    edges = materialise(
        _map_tiles(to_verify.join(vectors, "fingerprint"), compare, schema, "node")
    )

    link_counts = edges.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "root"))
    results = distinct.join(link_counts, "fingerprint", "left").join(
        components, "node", "left"
    )
    results = results.select(
        "fingerprint",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )
    component = coalesce("component_id", "vec_id")
    return skewed_join(
        rows.select("vec_id", "fingerprint"), results, "fingerprint", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero
    )
    halves = [F.hex(xxhash64(lit(salt), "label", "embedding")) for salt in range(2)]
    return when(is_valid, unhex(concat(*[lpad(half, 16, "0") for half in halves])))


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    # Scale by the largest magnitude first so that the squares do not overflow or underflow.
    scaled = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_lsh_hashes(threshold: float, miss_rate: float, seed: int) -> Column:
    """Return a struct of each vector's ``signature`` (its sign bits per table) and ``sketch``."""

    def hash_fn(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, group_sizes in batches:
            groups = defaultdict(list)
            lengths = vectors.value_lengths().to_pylist()
            params_by_size = {
                n: choose_lsh_params(n, threshold, miss_rate)
                for n in group_sizes.unique().to_pylist()
            }
            for row, (length, n) in enumerate(
                zip(lengths, group_sizes.to_pylist(), strict=True)
            ):
                groups[length, params_by_size[n]].append(row)
            signatures = np.empty(len(vectors), object)
            sketches = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
            for (_, params), rows in groups.items():
                hyperplanes = Hyperplanes(*params, seed)
                unit_vectors = _normalise_vectors(vectors.take(rows))
                signatures[rows] = np.fromiter(
                    hyperplanes.signatures(unit_vectors), object
                )
                sketches[rows] = hyperplanes.sketches(unit_vectors)
            signature = pa.array(signatures, pa.list_(pa.int32()))
            sketch = to_binary_array(
                sketches.ravel(), np.arange(len(vectors) + 1) * sketches.shape[1]
            )
            yield pa.StructArray.from_arrays(
                [signature, sketch], ["signature", "sketch"]
            )

    return arrow_udf(hash_fn, "signature array<int>, sketch binary")(
        "embedding", "peers"
    )


def _tiles(hashed: DataFrame, tile_rows: int) -> DataFrame:
    """Return a row per vector, table and tile. Oversized buckets get a tile per pair of chunks."""
    bucketed = hashed.select("*", posexplode_outer("signature").alias("table", "signs"))
    sizes = bucketed.groupBy(_BUCKET_KEYS).agg(
        ceil(count("*") / tile_rows).alias("chunks")
    )
    bucketed = join_summary(
        bucketed, sizes.filter(col("chunks") > 1), _BUCKET_KEYS, "left"
    )
    n_chunks = coalesce("chunks", lit(1))
    chunked = bucketed.select(
        *_BUCKET_KEYS,
        "fingerprint",
        "sketch",
        pmod(xxhash64("fingerprint"), n_chunks).alias("chunk"),
        explode(sequence(lit(0), n_chunks - 1)).alias("partner"),
    )
    chunk_pair = {
        "low": least("chunk", "partner"),
        "high": greatest("chunk", "partner"),
    }
    return chunked.withColumns(chunk_pair).select(
        xxhash64(*_TILE_KEYS).alias("tile"),
        *_GROUP_KEYS,
        "table",
        (col("chunk") > col("partner")).alias("is_high"),
        (col("chunk") == col("partner")).alias("is_whole"),
        "fingerprint",
        "sketch",
    )


def _map_tiles(
    rows: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    *order: str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each contain many complete, contiguous tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_tile = []
        for batch in batches:
            buffered = pa.Table.from_batches([*last_tile, batch]).combine_chunks()
            last_tile_start = _tile_bounds(buffered)[-2]
            last_tile = buffered[last_tile_start:].to_batches()
            yield from func(buffered[:last_tile_start]).to_batches()
        if last_tile:
            yield from func(pa.Table.from_batches(last_tile)).to_batches()

    partitioned = rows.repartition("tile", *_GROUP_KEYS).sortWithinPartitions(
        "tile", *order
    )
    return partitioned.mapInArrow(process_partition, schema)


def _tile_bounds(rows: pa.Table) -> list[int]:
    tiles = rows["tile"].to_numpy()
    return [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]


def _find_similar_pairs(
    rows: pa.Table, get_vectors: Callable[[slice], np.ndarray], threshold: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs, one row per chunk, with a dot product of at least ``threshold``.

    If the rows include a ``signature`` for the earlier tables, skip pairs that collided there.
    """
    is_high = rows["is_high"].to_numpy()
    is_whole = rows["is_whole"].to_numpy()
    prior_signs = (
        rows["signature"].to_numpy() if "signature" in rows.column_names else None
    )
    for start, end in pairwise(_tile_bounds(rows)):
        if end - start < 2:
            continue
        tile = slice(start, end)
        vectors = get_vectors(tile)
        if is_whole[start]:
            left, right = np.nonzero(vectors @ vectors.T >= threshold)
            left, right = left[left < right], right[left < right]
        else:
            low = np.flatnonzero(~is_high[tile])
            high = np.flatnonzero(is_high[tile])
            left, right = np.nonzero(vectors[low] @ vectors[high].T >= threshold)
            left, right = low[left], high[right]
        for signs in (
            () if prior_signs is None else np.array(prior_signs[tile].tolist()).T
        ):
            if not len(left):
                break
            no_collision = signs[left] != signs[right]
            left = left[no_collision]
            right = right[no_collision]
        if len(left):
            yield tile, left, right


def _filter_by_sketch(radius: int, rows: pa.Table) -> pa.Table:
    """Keep rows whose sketch is within Hamming distance ``radius`` of a candidate in their tile."""
    packed, _ = flat_bytes(rows["sketch"].combine_chunks())
    signs = 2 * np.unpackbits(packed).reshape(-1, _SKETCH_BITS).astype(np.float32) - 1
    has_match = np.zeros(len(rows), bool)
    min_dot_product = _SKETCH_BITS - 2 * radius
    for tile, left, right in _find_similar_pairs(
        rows, lambda tile: signs[tile], min_dot_product
    ):
        has_match[tile][left] = has_match[tile][right] = True
    return rows.filter(has_match)


def _compare_vectors(threshold: float, rows: pa.Table) -> pa.Table:
    """Return each linked vector's link count and the smallest node of its component, per tile."""
    vectors = rows["embedding"].combine_chunks()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    pairs = _find_similar_pairs(
        rows, lambda tile: _normalise_vectors(vectors[tile]), threshold
    )
    for tile, left, right in pairs:
        np.add.at(link_counts[tile], left, copies[tile][right])
        np.add.at(link_counts[tile], right, copies[tile][left])
        roots[tile] = tile.start + _label_components(
            tile.stop - tile.start, left, right
        )
    edges = rows.select(["fingerprint", "node"]).append_column(
        "root", rows["node"].take(roots)
    )
    return edges.append_column("links", pa.array(link_counts)).filter(link_counts > 0)


def _label_components(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
