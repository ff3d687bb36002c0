"""Distributed connected components.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond": large-star and small-star
steps alternate until every component is a star centred on its smallest node. Even long chains
converge in a few iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sunledger.llm.frames import skewed_join
from sunledger.workspace import materialise


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every connected node except the smallest in its component.

    ``raw_edges`` has two id columns. Direction, duplicates, self-loops and null ids are ignored.
    """
    src_col, dst_col = raw_edges.columns
    edges = raw_edges.select(
        greatest(src_col, dst_col).alias("upper"),
        least(src_col, dst_col).alias("lower"),
    )
    edges = materialise(edges.filter(col("upper") > col("lower")).distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("upper").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("upper", "lower")
    joined = skewed_join(edges, min_neighbours, "lower", "left")
    return joined.select("upper", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skewed_join(edges, _min_neighbours(edges), "upper", "left")
    upper = when(col("lower") == col("lowest"), col("upper")).otherwise(col("lower"))
    return joined.select(upper.alias("upper"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "upper")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_upper").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).count() == 0
