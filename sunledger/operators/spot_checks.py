"""Select individual runs from deliveries for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from sunledger.functions.numbers import for_ranking
from sunledger.functions.times import TimestampLike, to_utc_date, horizon_hours, instant
from sunledger.operators.joins import join_summary
from sunledger.operators.scoring import aggregate_errors, known_errors, pooled_scores
from sunledger.schemas import CREATED, END, START


def select_nth_init(
    runs: DataFrame, run_no: int, keys: Sequence[str] = (), or_latest: bool = False
) -> DataFrame:
    """Return the ``run_no``-th earliest creation time (1-based) of each series.

    A series with fewer runs is omitted, or falls back to its latest time if ``or_latest`` is set.
    Spark applies the rank limit before the shuffle, so each task only shuffles its earliest times.
    """
    earliest = (
        runs.select(*keys, CREATED)
        .filter(col(CREATED).isNotNull())
        .distinct()
        .withColumn(
            "run_no", row_number().over(Window.partitionBy(*keys).orderBy(CREATED))
        )
        .filter(col("run_no") <= run_no)
    )
    if or_latest:
        return earliest.groupBy(*keys).agg(F.max(CREATED).alias(CREATED))
    return earliest.filter(col("run_no") == run_no).drop("run_no")


def filter_by_init(delivery: DataFrame, init_time: TimestampLike) -> DataFrame:
    """Return the rows of the runs created at ``init_time``."""
    return delivery.filter(col(CREATED) == instant(init_time))


def worst_runs(errors: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Return the ``init_time`` with the largest total absolute error on each series' worst dates.

    Ties go to the earlier target date and run. Dates with only null creation times are omitted.
    """
    day_keys = [*keys, "target_date"]
    dated = known_errors(errors).withColumn("target_date", to_utc_date(END))
    per_run = aggregate_errors(dated, [*day_keys, CREATED])
    sort_key = struct(-for_ranking(col("mae") * col("n")), CREATED)
    worst_init = min_by(CREATED, when(col(CREATED).isNotNull(), sort_key)).alias(
        "init_time"
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        for_ranking("mae").desc(), "target_date"
    )
    return (
        per_run.groupBy(*day_keys)
        .agg(worst_init, *pooled_scores())
        .withColumn("rank_no", row_number().over(rank_window))
        .filter((col("rank_no") <= days) & col("init_time").isNotNull())
        .select(*day_keys, "init_time")
    )


def select_run_rows(delivery: DataFrame, selected_runs: DataFrame) -> DataFrame:
    """Return the rows of the runs from ``select_nth_init``, with ``init_time`` and horizon."""
    return (
        join_summary(delivery, selected_runs, selected_runs.columns, "left_semi")
        .withColumn("horizon_hours", horizon_hours(CREATED, END))
        .withColumnRenamed(CREATED, "init_time")
    )


def run_preview(
    run_rows: DataFrame, keys: Sequence[str] = (), tail_rows: int = 20
) -> DataFrame:
    """Rank a run's rows by period start (nulls last) and flag the final ones as ``in_tail``.

    Tied rows share a ``period_no``. Ranks are computed from counts per period, so a heavily
    duplicated run is never sorted in a single task. ``run_rows`` is read twice.
    """
    run_keys = [*keys, "init_time"]
    keyed_df = run_rows.withColumn("_period", struct(col(START).isNull(), START))
    run_window = Window.partitionBy(*run_keys)
    running_count = F.sum("count").over(run_window.orderBy("_period"))
    ranks = (
        keyed_df.groupBy(*run_keys, "_period")
        .count()
        .select(
            *run_keys,
            "_period",
            (running_count - col("count") + 1).cast("int").alias("period_no"),
            (F.sum("count").over(run_window) - running_count < tail_rows).alias(
                "in_tail"
            ),
        )
    )
    return keyed_df.join(ranks, [*run_keys, "_period"]).drop("_period")


def actuals_window(
    actuals: DataFrame, selected_runs: DataFrame, days: int = 1
) -> DataFrame:
    """Return the actuals from each run's init time to the end of the date ``days`` days later."""
    dates = [date_add(to_utc_date("init_time"), offset) for offset in range(days + 1)]
    return (
        selected_runs.withColumnRenamed(CREATED, "init_time")
        .withColumn("_date", explode(array(*dates)))
        .join(actuals.withColumn("_date", to_utc_date(END)), "_date")
        .filter(col(START) >= col("init_time"))
        .drop("_date")
    )


def comparison_series(
    deliveries: DataFrame,
    actuals: DataFrame,
    selected_runs: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build chart data with one ``series`` per model's selected run and one for ``observed``."""
    columns = [*keys, "init_time", "series", END, "generation_mw"]
    forecasts = select_run_rows(deliveries, selected_runs).withColumnRenamed(
        "model", "series"
    )
    observed = actuals_window(actuals, selected_runs).withColumn(
        "series", lit("observed")
    )
    return forecasts.select(*columns).unionByName(observed.select(*columns))
