"""Fit the ensemble weights that minimise squared error over a backtest's models."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, avg, col, count

from sunledger.operators.scoring import model_pairs
from sunledger.schemas import DOUBLE, LONG, STRING, make_schema
from sunledger.session import pickle_by_value

_TOLERANCE = 1e-13


def solve_ensemble_weights(moments: np.ndarray) -> np.ndarray:
    """Find the non-negative weights that sum to 1 and minimise ``w @ moments @ w``.

    Up to scale, this is a non-negative least-squares problem with Gram matrix ``moments + 1``,
    solved with the active-set method of Lawson and Hanson (1974).
    """
    n_models = len(moments)
    best = np.diag(moments).argmin()
    if moments[best, best] == 0:
        return np.eye(n_models)[best]
    gram = moments / moments[best, best] + 1
    weights = np.eye(n_models)[best] / 2
    for _ in range(10 * n_models):
        neg_gradient = np.where(weights > 0, 0, 1 - gram @ weights)
        if neg_gradient.max() <= _TOLERANCE:
            break
        active = (weights > 0) | (np.arange(n_models) == neg_gradient.argmax())
        while True:
            trial = np.zeros(n_models)
            trial[active] = np.linalg.lstsq(
                gram[active][:, active], np.ones(active.sum())
            )[0]
            infeasible = np.flatnonzero(trial < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (weights[infeasible] - trial[infeasible])
            weights = np.maximum(weights + step_sizes.min() * (trial - weights), 0)
            active[infeasible[step_sizes.argmin()]] = False
        weights = trial
    return weights / weights.sum()


def _fit_backtest(pairs: pd.DataFrame) -> pd.DataFrame:
    self_pairs = pairs[pairs["model"] == pairs["other"]].sort_values("model")
    models = pd.Index(self_pairs["model"])
    rows = models.get_indexer(pairs["model"])
    columns = models.get_indexer(pairs["other"])
    moments = np.zeros((len(models), len(models)))
    moments[rows, columns] = moments[columns, rows] = pairs["moment"]
    weights = solve_ensemble_weights(moments)
    return self_pairs.drop(columns=["other", "moment"]).assign(
        weight=weights,
        model_rmse=np.sqrt(np.diag(moments)),
        ensemble_rmse=np.sqrt(max(weights @ moments @ weights, 0)),
    )


def ensemble_weights(
    samples: DataFrame, model_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fit each backtest's weights on the samples that have a forecast from all of its ``models``.

    The MSE of any ensemble can be derived from the mean pairwise products of model errors, so each
    backtest's task receives only one row per model pair.
    """
    pair_moments = (
        model_pairs(samples, with_self=True)
        .groupBy(
            *keys,
            array_size("entries").alias("models"),
            col("a.model").alias("model"),
            col("b.model").alias("other"),
        )
        .agg(
            count("*").alias("n"),
            avg(col("a.error_mw") * col("b.error_mw")).alias("moment"),
        )
        .join(model_counts, [*keys, "models"])
        .drop("models")
    )
    schema = make_schema(
        **{key: samples.schema[key].dataType for key in keys},
        model=STRING,
        n=LONG,
        weight=DOUBLE,
        model_rmse=DOUBLE,
        ensemble_rmse=DOUBLE,
    )
    return pair_moments.groupBy(*keys).applyInPandas(
        pickle_by_value(_fit_backtest), schema
    )
