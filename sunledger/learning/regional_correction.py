"""Multiplicative bias correction of regional forecasts, using per-model and per-region factors.

The factor that minimises absolute error is the median of observed / forecast, weighted by the
forecast. Both factors are derived from histograms of that ratio, built in a single pass. Separate
factors let a region seen with only one model be corrected for the other models too.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
)

from sunledger.operators.joins import join_summary
from sunledger.workspace import checkpoint_summary

# The ratio is clipped to these bounds and binned on a log scale in steps of 0.5%.
_BINS_PER_UNIT = 200
_LOWEST_RATIO, _HIGHEST_RATIO = 0.001, 20.0


class Correction(NamedTuple):
    """A trained correction: ``model_factor`` by model and ``region_factor`` by region."""

    models: DataFrame
    regions: DataFrame

    def save(self, path: str) -> None:
        """Write both factor tables as Parquet under a new path."""
        for name, factors in self._asdict().items():
            factors.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Correction":
        """Load a saved correction."""
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in cls._fields])

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add a non-negative ``corrected_mw``. Unknown models and regions use a factor of 1."""
        joined = join_summary(forecasts, self.models, ["model"], "left")
        joined = join_summary(joined, self.regions, ["gsp_id"], "left")
        factor = coalesce("model_factor", lit(1.0)) * coalesce(
            "region_factor", lit(1.0)
        )
        forecast = col("forecast_mw")
        corrected = when(forecast < 0, 0.0).otherwise(forecast * factor)
        return joined.select(*forecasts.columns, corrected.alias("corrected_mw"))


def _weighted_median(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    reaches_median = (
        F.sum("weight").over(window.orderBy("bin")) >= F.sum("weight").over(window) / 2
    )
    return (
        histogram.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"))
        .withColumn("candidate", when(reaches_median, col("bin")))
        .groupBy(*keys)
        .agg(F.min("candidate").alias("median"), F.sum("n").alias("cases"))
    )


def train_correction(samples: DataFrame, prior_count: float = 10.0) -> Correction:
    """Fit the correction factors from ``forecast_mw`` and ``observed_mw``.

    Each region's factor is shrunk towards 1, as if it had ``prior_count`` extra unbiased samples.
    """
    ratio = col("observed_mw") / col("forecast_mw")
    clipped_ratio = least(greatest(ratio, lit(_LOWEST_RATIO)), lit(_HIGHEST_RATIO))
    histogram = checkpoint_summary(
        samples.filter(col("forecast_mw") > 0)
        .groupBy(
            "model", "gsp_id", rint(log(clipped_ratio) * _BINS_PER_UNIT).alias("bin")
        )
        .agg(F.sum("forecast_mw").alias("weight"), count("*").alias("n"))
    )
    models = checkpoint_summary(_weighted_median(histogram, ["model"]))
    residuals = join_summary(histogram, models, ["model"]).withColumn(
        "bin", expr("bin - median")
    )
    regions = _weighted_median(residuals, ["gsp_id"])

    factor = exp(col("median") / _BINS_PER_UNIT)
    shrinkage_weight = col("cases") / (col("cases") + prior_count)
    return Correction(
        models.select("model", factor.alias("model_factor")),
        regions.select(
            "gsp_id", (1 + (factor - 1) * shrinkage_weight).alias("region_factor")
        ),
    )


def score_correction(corrected: DataFrame) -> DataFrame:
    """Return the MAE before and after correction, per model and overall (null ``model``)."""
    observed = col("observed_mw")
    return corrected.rollup("model").agg(
        count("*").alias("n"),
        avg(F.abs(col("forecast_mw") - observed)).alias("mae_before"),
        avg(F.abs(col("corrected_mw") - observed)).alias("mae_after"),
    )
