"""Linear quantile regression of observed on forecast generation, in a few passes.

Uses the aggregate and iterative disaggregate (AID) algorithm (Park and Klabjan, 2016). Samples are
grouped into cells and a line is fitted to the weighted centroids. The pinball loss is convex, so
the loss on the centroids is a lower bound on the optimal loss over the samples. The next pass
splits the cells along the fitted line, which makes that line's loss exact and tightens the bound.
Fitting stops once the optimality gap is within tolerance.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
)

from sunledger.operators.joins import join_summary, stack
from sunledger.schemas import DOUBLE, INT, LONG, STRING, make_schema
from sunledger.session import pickle_by_value
from sunledger.workspace import checkpoint_summary

_FIT_FIELDS = {"model": STRING, "level_pct": INT, "n": LONG} | dict.fromkeys(
    ["intercept", "slope", "pinball_loss"], DOUBLE
)
_ITERATION_SCHEMA = make_schema(
    **_FIT_FIELDS, loss_bound=DOUBLE, next_intercept=DOUBLE, next_slope=DOUBLE
)
# The line observed = forecast. No cell straddles it, even in the first pass.
_IDENTITY = (0.0, 1.0)
_MAX_BIN = 128
_NEGLIGIBLE_LOSS_MW = 1e-9


def fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, quantile: float
) -> tuple[float, float]:
    """Return the intercept and slope that minimise the weighted pinball loss.

    For a given slope, the optimal intercept is a weighted quantile of the residuals. The resulting
    loss is convex in the slope, which is found by bisection on its angle.
    """
    low, high = -np.pi / 2, np.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        residuals = y - np.tan(angle) * x
        order = np.argsort(residuals)
        rank = np.searchsorted(np.cumsum(weights[order]), quantile * weights.sum())
        pivot = order[rank]
        is_below = np.arange(len(order)) < rank
        derivative = np.sum(
            weights[order] * (is_below - quantile) * (x[order] - x[pivot])
        )
        if derivative == 0:
            break
        low, high = (low, angle) if derivative > 0 else (angle, high)
    return float(residuals[pivot]), float(np.tan(angle))


def _fit_model(pdf: pd.DataFrame, levels_pct: Sequence[int]) -> pd.DataFrame:
    """Return the best line so far and the next candidate for each quantile level.

    ``pdf`` contains one model's cells and its previous candidate lines.
    """
    cells = pdf[pdf["n"].notna()].sort_values(["x", "y"])
    candidates = pdf[pdf["n"].isna()]
    x, y, weights = (cells[name].to_numpy() for name in ("x", "y", "n"))

    def pinball_loss(line: tuple[float, float], level: float) -> float:
        residuals = y - (line[0] + line[1] * x)
        return np.average(
            np.maximum(level * residuals, (level - 1) * residuals), weights=weights
        )

    lines = [
        _IDENTITY,
        *((line.intercept, line.slope) for line in candidates.itertuples()),
    ]
    fits = []
    for pct in levels_pct:
        best_loss, best_line = min(
            (pinball_loss(line, pct / 100), line) for line in lines
        )
        next_line = fit_weighted_line(x, y, weights, pct / 100)
        fit_values = (
            *best_line,
            best_loss,
            pinball_loss(next_line, pct / 100),
            *next_line,
        )
        fits.append((cells["model"].iloc[0], pct, int(weights.sum()), *fit_values))
    return pd.DataFrame(fits)


def _bin(value: Column, bins_per_unit: int) -> Column:
    """Assign a signed, roughly logarithmic bin. No bin spans both sides of 0."""
    magnitude = least(floor(log1p(F.abs(value)) * bins_per_unit) + 1, lit(_MAX_BIN))
    return when(value < 0, -magnitude).otherwise(magnitude)


def _cells(samples: DataFrame, *extra_keys: Column) -> DataFrame:
    x, y = col("x"), col("y")
    # Clamp the mean: rounding could make equal forecasts differ, and a steep line would fit that.
    centroid_x = greatest(F.min(x), least(F.max(x), avg(x)))
    return (
        samples.groupBy("model", _bin(x, 6), _bin(y - x, 4), *extra_keys)
        .agg(count("*").alias("n"), centroid_x.alias("x"), avg(y).alias("y"))
        .select("model", "n", "x", "y")
    )


def _split_cells(
    samples: DataFrame, candidates: DataFrame, lines_per_model: int
) -> DataFrame:
    """Return the cells of the models in ``candidates``, split along each candidate line."""
    model_lines = candidates.groupBy("model").agg(
        collect_list(struct("intercept", "slope")).alias("all")
    )
    lines = [col("all")[index] for index in range(lines_per_model)]
    is_above = [
        col("y") > line["intercept"] + line["slope"] * col("x") for line in lines
    ]
    return _cells(join_summary(samples, model_lines, ["model"]), xxhash64(*is_above))


def fit_quantile_regressions(
    samples: DataFrame,
    levels_pct: Sequence[int] = (10, 50, 90),
    tolerance: float = 0.005,
) -> DataFrame:
    """Regress ``y`` on ``x`` per ``model`` and level, to within ``tolerance`` of the optimal loss.

    Scans ``samples`` until every fit converges, usually in two or three passes. Termination is
    guaranteed because each pass that does not converge splits a cell. The returned loss is exact.
    """
    if tolerance <= 0:
        raise ValueError(
            "the tolerance must be above 0, or rounding could keep a line unproven"
        )

    def fit_models(df: DataFrame) -> DataFrame:
        fit_fn = pickle_by_value(lambda model_pdf: _fit_model(model_pdf, levels_pct))
        return checkpoint_summary(
            df.groupBy("model").applyInPandas(fit_fn, _ITERATION_SCHEMA)
        )

    exceeds_tolerance = (
        col("pinball_loss") > col("loss_bound") * (1 + tolerance) + _NEGLIGIBLE_LOSS_MW
    )
    fits = fit_models(_cells(samples))
    converged = []
    candidates = []
    while not (unconverged := fits.filter(exceeds_tolerance).select("model")).isEmpty():
        converged.append(fits.join(unconverged, "model", "left_anti"))
        candidates.append(
            fits.selectExpr("model", "next_intercept intercept", "next_slope slope")
        )
        lines = stack(*candidates).join(unconverged, "model", "left_semi")
        fits = fit_models(
            stack(
                _split_cells(samples, lines, len(candidates) * len(levels_pct)), lines
            )
        )
    return stack(*converged, fits).select(*_FIT_FIELDS)
