"""Confidence intervals for the mean absolute error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from sunledger.session import shuffle_partitions

_RESAMPLES_PER_CHUNK = 100


def mae_interval(
    daily_scores: DataFrame,
    keys: Sequence[str] = (),
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap interval for each series' ``mae`` from its daily scores.

    Errors within a ``target_date`` are correlated by weather, so whole days are resampled, not
    rows. Each series is shuffled as one array with an element per date, and its resamples are
    distributed over tasks in chunks. Sampling hashes the seed, resample and draw numbers, so the
    result does not depend on partitioning or retries.
    """
    day = struct("target_date", "n", (col("mae") * col("n")).alias("total"))
    series = daily_scores.groupBy(*keys).agg(
        count("*").alias("day_count"),
        (F.sum(day["total"]) / F.sum("n")).alias("mae"),
        sort_array(collect_list(day)).alias("days"),
    )
    chunk_starts = sequence(lit(1), lit(n_resamples), lit(_RESAMPLES_PER_CHUNK))
    chunk_end = least(col("chunk") + _RESAMPLES_PER_CHUNK - 1, lit(n_resamples))
    day_index = pmod(xxhash64(lit(seed), "resample", "draw"), "day_count").cast("int")
    resampled = (
        series.withColumn("chunk", explode(chunk_starts))
        .repartition(shuffle_partitions(daily_scores.sparkSession), *keys, "chunk")
        .withColumn("resample", explode(sequence("chunk", chunk_end)))
        .withColumn("draw", explode(sequence(lit(1), "day_count")))
        .withColumn("day", get("days", day_index))
        .groupBy(*keys, "chunk", "resample", "day_count", "mae")
        .agg((F.sum("day.total") / F.sum("day.n")).alias("figure"))
    )
    tail = (1 - confidence) / 2
    return (
        resampled.groupBy(*keys, "day_count")
        .agg(
            F.max("mae").alias("mae"),
            percentile("figure", [tail, 1 - tail]).alias("ends"),
        )
        .withColumns({"mae_low": col("ends")[0], "mae_high": col("ends")[1]})
        .drop("ends")
    )
