"""A linear bias correction, cross-validated by year."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from sunledger.operators.joins import join_summary


def fit_leave_one_year_out(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """For each ``fold_year``, fit a least-squares regression of ``y`` on ``x`` on all other years.

    Central moments are computed per year in one pass, then pooled over each fold's training years.
    Falls back to the identity if the training set has fewer than two distinct forecasts.
    """
    moments = struct(
        "fold_year",
        count("*").alias("n"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        var_pop("x").alias("xx"),
        covar_pop("x", "y").alias("xy"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    folds = (
        samples.groupBy(*keys, "fold_year")
        .agg(moments.alias("own"))
        .withColumn(
            "years", sort_array(collect_list("own").over(Window.partitionBy(*keys)))
        )
        .withColumn(
            "train", F.filter("years", lambda year: year.fold_year != col("fold_year"))
        )
    )

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate("train", lit(0.0), lambda acc, year: acc + year.n * term(year))

    mean_x, mean_y = col("mean_x"), col("mean_y")
    slope = try_divide(
        weighted_sum(lambda year: year.xy + (year.x - mean_x) * (year.y - mean_y)),
        weighted_sum(lambda year: year.xx + (year.x - mean_x) * (year.x - mean_x)),
    )
    has_variance = array_min("train.low") < array_max("train.high")
    return (
        folds.withColumn("n_train", weighted_sum(lambda year: lit(1)).cast("long"))
        .withColumn("mean_x", try_divide(weighted_sum(lambda year: year.x), "n_train"))
        .withColumn("mean_y", try_divide(weighted_sum(lambda year: year.y), "n_train"))
        .withColumn("slope", when(has_variance, slope))
        .select(
            *keys,
            "fold_year",
            "n_train",
            coalesce(mean_y - col("slope") * mean_x, lit(0.0)).alias("intercept"),
            coalesce("slope", lit(1.0)).alias("slope"),
        )
    )


def cross_validate_correction(
    samples: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each fold's fit and MAE before and after correction. Scans ``samples`` twice."""
    fold_keys = [*keys, "fold_year"]
    corrected = greatest(col("intercept") + col("slope") * col("x"), lit(0.0))
    return (
        join_summary(samples, fit_leave_one_year_out(samples, keys), fold_keys)
        .groupBy(*fold_keys)
        .agg(
            F.max("n_train").alias("n_train"),
            count("*").alias("n_test"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            avg(F.abs(col("x") - col("y"))).alias("mae_before"),
            avg(F.abs(corrected - col("y"))).alias("mae_after"),
        )
    )
