"""Cluster regions by their daily generation profile with k-means.

k-means needs many restarts to avoid poor local optima. All restarts share the same passes over the
profiles: one per k-means++ seed, then one per Lloyd iteration. Only centroids and their costs are
collected to the driver.
"""

import json
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
    zip_with,
)

from sunledger.schemas import NATIONAL_GSP_ID

HOURS = 24

Centroids = list[list[float]]

# A restart stops early once an iteration lowers its cost by less than this fraction.
_MIN_IMPROVEMENT = 0.01
# The best restart iterates until every centroid coordinate moves by less than this.
_CONVERGENCE_TOLERANCE = 1e-7


class _LloydStepResult(NamedTuple):
    """The mean and lowest region id of each cluster, and the total cost of the input centroids."""

    means: Centroids
    first_regions: list[int]
    cost: float


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build each producing region's ``profile``: hourly mean generation, normalised to sum to 1."""
    hourly = (
        readings.filter(col("gsp_id") != NATIONAL_GSP_ID)
        .groupBy("gsp_id", F.hour("datetime_gmt").alias("hour"))
        .agg(avg("generation_mw").alias("mean"))
        .groupBy("gsp_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "mean"))).alias("means"),
            F.sum("mean").alias("total"),
        )
    )

    def hourly_fraction(hour: Column) -> Column:
        # Round so that regions differing only in scale get exactly the same profile.
        return F.round(
            coalesce(try_element_at("means", hour), lit(0.0)) / col("total"), 12
        )

    profile = transform(sequence(lit(0), lit(HOURS - 1)), hourly_fraction)
    return hourly.filter(col("total") > 0).select("gsp_id", profile.alias("profile"))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _literal(value: list, schema: str) -> Column:
    """Build a large literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def _assign_clusters(profiles: DataFrame, restarts: dict[int, Centroids]) -> DataFrame:
    """Find the nearest ``cluster`` and its ``squared`` distance per profile and ``restart``."""
    records = [
        {"restart": restart, "centres": centroids}
        for restart, centroids in restarts.items()
    ]
    restart_array = _literal(
        records, "array<struct<restart: int, centres: array<array<double>>>>"
    )

    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("squared"), index.alias("cluster")
        )

    exploded = profiles.select("gsp_id", "profile", inline(restart_array))
    nearest = exploded.withColumn(
        "nearest", array_min(transform("centres", build_candidate))
    )
    return nearest.select("gsp_id", "profile", "restart", "nearest.*")


def _init_centroids(
    profiles: DataFrame, restarts: dict[int, Centroids], k: int, seed: int
) -> dict[int, Centroids]:
    """Extend each restart to ``k`` centroids with k-means++, at most one per distinct profile.

    Profiles are sampled in proportion to their squared distance: each gets an exponentially
    distributed key with that rate, and the smallest key is selected.
    """
    restarts = dict(restarts)
    for draw in range(k):
        if not (
            pending := {
                key: centroids
                for key, centroids in restarts.items()
                if len(centroids) < k
            }
        ):
            break
        row_hash = xxhash64("gsp_id", "restart", lit(draw), lit(seed))
        weight = coalesce("squared", lit(1.0))
        sort_key = try_divide(-log((pmod(row_hash, lit(2**52)) + 1) / 2**52), weight)
        sampled = (
            _assign_clusters(profiles, pending)
            .groupBy("restart")
            .agg(min_by("profile", sort_key))
        )
        restarts |= {
            key: [*pending[key], centroid]
            for key, centroid in sampled.collect()
            if centroid
        }
    return restarts


def _lloyd_step(
    profiles: DataFrame, restarts: dict[int, Centroids]
) -> dict[int, _LloydStepResult]:
    """Run one Lloyd iteration for all restarts. Empty clusters are dropped."""
    mean = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))})")
    aggs = [
        mean.alias("mean"),
        F.min("gsp_id").alias("first"),
        F.sum("squared").alias("cost"),
    ]
    clusters = (
        _assign_clusters(profiles, restarts)
        .groupBy("restart", "cluster")
        .agg(*aggs)
        .collect()
    )
    steps = {}
    for restart, rows in groupby(sorted(clusters), key=lambda cluster: cluster.restart):
        _, _, means, min_gsp_ids, costs = map(list, zip(*rows, strict=True))
        steps[restart] = _LloydStepResult(means, min_gsp_ids, sum(costs))
    return steps


def _select_best_restart(
    profiles: DataFrame, active_restarts: dict[int, Centroids]
) -> Centroids:
    """Iterate each restart until its cost plateaus, and return the lowest-cost centroids."""
    latest: dict[int, _LloydStepResult] = {}
    while active_restarts:
        steps = _lloyd_step(profiles, active_restarts)
        active_restarts = {
            restart: step.means
            for restart, step in steps.items()
            if restart not in latest
            or step.cost < (1 - _MIN_IMPROVEMENT) * latest[restart].cost
        }
        latest |= steps
    return min(latest.values(), key=lambda step: step.cost).means


def _has_converged(centroids: Centroids, means: Centroids) -> bool:
    shifts = (
        abs(a - b) for pair in zip(centroids, means) for a, b in zip(*pair, strict=True)
    )
    return len(means) == len(centroids) and max(shifts) < _CONVERGENCE_TOLERANCE


def cluster_profiles(
    profiles: DataFrame, k: int = 4, n_restarts: int = 24, seed: int = 0
) -> DataFrame:
    """Return each region's ``cluster_no`` and its ``distance`` from that cluster's centroid.

    There are ``k`` clusters, capped at the number of distinct profiles and numbered from 1 in order
    of their lowest region id. ``profiles`` is scanned once per pass.
    """
    restarts = _init_centroids(
        profiles, {restart: [] for restart in range(n_restarts)}, k, seed
    )
    if not (k := len(restarts[0])):
        return profiles.select(
            "gsp_id", lit(1).alias("cluster_no"), lit(0.0).alias("distance")
        )
    centroids = []
    means = _select_best_restart(profiles, restarts)
    while not _has_converged(centroids, means):
        centroids = _init_centroids(profiles, {0: means}, k, seed)[0]
        means, min_gsp_ids, _ = _lloyd_step(profiles, {0: centroids})[0]

    cluster_numbers = lit(
        [sorted(min_gsp_ids).index(gsp_id) + 1 for gsp_id in min_gsp_ids]
    )
    cluster_mean = get(_literal(means, "array<array<double>>"), "cluster")
    return _assign_clusters(profiles, {0: centroids}).select(
        "gsp_id",
        get(cluster_numbers, "cluster").alias("cluster_no"),
        sqrt(_squared_distance(cluster_mean)).alias("distance"),
    )
