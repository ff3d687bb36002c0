"""Impute missing regional generation from the national series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from sunledger.operators.joins import join_summary
from sunledger.schemas import NATIONAL_GSP_ID


def impute_from_national(readings: DataFrame) -> DataFrame:
    """Compute ``imputed_mw`` for each regional reading that has a capacity but null generation.

    A region's yield (generation / capacity) is modelled as ``slope`` times the national yield at
    the same timestamp. The slope defaults to 1 if it cannot be fitted. ``readings`` is scanned
    three times.
    """
    yields = readings.filter(col("capacity_mwp") > 0).withColumn(
        "y", try_divide("generation_mw", "capacity_mwp")
    )
    is_national = col("gsp_id") == NATIONAL_GSP_ID
    x = col("x")
    y = col("y")
    national = yields.filter(is_national & y.isNotNull()).select(
        "datetime_gmt", y.alias("x")
    )
    joined = join_summary(yields.filter(~is_national), national, ["datetime_gmt"])

    slope = try_divide(F.sum(x * y), F.sum(when(y.isNotNull(), x * x)))
    region_slopes = joined.groupBy("gsp_id").agg(
        count(y).alias("n_train"), coalesce(slope, lit(1.0)).alias("slope")
    )
    imputed = col("slope") * x * col("capacity_mwp")
    return join_summary(joined.filter(y.isNull()), region_slopes, ["gsp_id"]).select(
        "gsp_id", "datetime_gmt", "n_train", "slope", imputed.alias("imputed_mw")
    )
