"""Point-in-time forecast selection and timestamp shift detection for deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from sunledger.functions.times import add_minutes, seconds_between
from sunledger.operators.joins import join_summary
from sunledger.schemas import CREATED, DELIVERY_NAMES, END
from sunledger.shares import repartition_by_row_count

LEAD_HOURS = (0, 1, 2, 4, 8, 12, 24, 36)
SHIFT_MINS = (-60, -30, 0, 30, 60)

# MAE values within this tolerance are treated as tied.
_TIE_TOLERANCE_MW = 1e-6


def latest_forecasts(
    deliveries: DataFrame, keys: Sequence[str], lead_hours: Sequence[int] = LEAD_HOURS
) -> DataFrame:
    """Return the latest forecast per series and period as of each lead time before the period end.

    Rows without a central value are dropped and duplicates are averaged. Each forecast covers the
    lead times between its own and the next forecast's, so rows are shuffled once rather than
    replicated per lead time.
    """
    period_keys = [*keys, END]
    measures = list(DELIVERY_NAMES.values())
    lead_secs = seconds_between(CREATED, END)
    next_lead_secs = lead(lead_secs).over(
        Window.partitionBy(*period_keys).orderBy(CREATED)
    )

    def lead_if_covered(hours: int) -> Column:
        is_latest = coalesce(col("next_lead") < hours * 3600, lit(True))
        return when((lead_secs >= hours * 3600) & is_latest, hours)

    covered_leads = array_compact(array(*map(lead_if_covered, sorted(set(lead_hours)))))
    forecasts = deliveries.dropna(subset=[CREATED, END, "generation_mw"])
    return (
        repartition_by_row_count(forecasts, *period_keys, row_count=deliveries.count())
        .groupBy(*period_keys, CREATED)
        .agg(*[avg(name).alias(name) for name in measures])
        .withColumn("next_lead", next_lead_secs)
        .withColumn("lead_hours", explode(covered_leads))
        .select(*keys, "lead_hours", END, col(CREATED).alias("init_time"), *measures)
    )


def pivot_shifted_actuals(
    actuals: DataFrame, shift_mins: Sequence[int] = SHIFT_MINS
) -> DataFrame:
    """Pivot actuals to one column per shift, keeping period ends observed at every shift.

    The values in ``shift_mins`` must be distinct.
    """
    exploded = actuals.select(
        "generation_mw", END, explode(lit(list(shift_mins))).alias("shift")
    )
    columns = [
        F.max(when(col("shift") == shift, col("generation_mw"))).alias(
            f"observed_{index}"
        )
        for index, shift in enumerate(shift_mins)
    ]
    return (
        exploded.groupBy(add_minutes(END, -col("shift")).alias(END))
        .agg(*columns)
        .dropna()
    )


def error_by_shift(
    deliveries: DataFrame,
    shifted_actuals: DataFrame,
    keys: Sequence[str],
    shift_mins: Sequence[int] = SHIFT_MINS,
) -> DataFrame:
    """Compute ``mae`` per series and shift, using the same ``n`` rows for every shift.

    ``shifted_actuals`` comes from ``pivot_shifted_actuals``. ``is_best`` flags the lowest error,
    with ties broken by the smallest absolute shift, then the lowest shift.
    """
    scores = [
        struct(
            lit(shift).alias("shift_mins"),
            avg(F.abs(col("generation_mw") - col(f"observed_{index}"))).alias("mae"),
        )
        for index, shift in enumerate(shift_mins)
    ]
    forecasts = deliveries.select(*keys, END, "generation_mw")
    grouped = join_summary(
        forecasts.dropna(subset=[END, "generation_mw"]), shifted_actuals, [END]
    ).groupBy(*keys)
    scored = grouped.agg(count("*").alias("n"), array(*scores).alias("scores"))

    series_window = Window.partitionBy(*keys)
    is_worse = col("mae") > F.min("mae").over(series_window) + _TIE_TOLERANCE_MW
    rank = row_number().over(
        series_window.orderBy("is_worse", F.abs("shift_mins"), "shift_mins")
    )
    return (
        scored.select(*keys, "n", inline("scores"))
        .withColumn("is_worse", is_worse)
        .select(*keys, "shift_mins", "n", "mae", (rank == 1).alias("is_best"))
    )
