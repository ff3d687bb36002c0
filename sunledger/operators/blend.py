"""Blend a short-range model, the *overlay*, into a longer-range one, the *base*.

The two are first *paired*: one row per run and horizon, with ``base_pred``, ``overlay_pred`` and so
on, and with a ``base_run_id`` and ``overlay_run_id`` that are null where that model has no row.
Only runs present in the base are kept in the blend.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from sunledger.functions.times import TimestampLike, instant, minutes_between
from sunledger.operators.forecasts import quantile_columns
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.series import with_previous
from sunledger.schemas import OUTPUT_LABELS, PERIOD_MINS

Weights = Mapping[int, float]

SIDES = ("base", "overlay")

# Overlay weight by horizon in minutes during the transition to the base, which gets 1 - weight.
HANDOVER_WEIGHTS: Weights = {420: 0.75, 450: 0.5, 480: 0.25}


def scheduled_weight(weights: Weights = HANDOVER_WEIGHTS) -> Column:
    """Return the overlay weight for each row's horizon, or null if it is not in ``weights``."""
    if any(not 0 <= weight <= 1 for weight in weights.values()):
        raise ValueError(f"blend weights must lie between 0 and 1, got {dict(weights)}")
    cases = [
        when(col("horizon_mins") == h, float(weight)) for h, weight in weights.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def weighted_mean(base: Column, overlay: Column, weight: Column) -> Column:
    """Return the weighted mean of both models, or the overlay value where ``weight`` is null."""
    return when(weight.isNull(), overlay).otherwise(
        overlay * weight + base * (1 - weight)
    )


def blended_value(quantile: str, weight: Column) -> Column:
    """Blend one quantile of aligned models, falling back to the base where the overlay is null."""
    base = col(f"base_{quantile}")
    overlay = col(f"overlay_{quantile}")
    return when(overlay.isNull(), base).otherwise(weighted_mean(base, overlay, weight))


def to_side_columns(forecasts: DataFrame, base: str, overlay: str) -> DataFrame:
    """Filter to two models and copy each row's ``run_id`` and values to side-prefixed columns."""
    model = col("model")
    return forecasts.filter(model.isin(base, overlay)).withColumns(
        {
            f"{side}_{name}": when(model == side_model, col(name))
            for side, side_model in zip(SIDES, (base, overlay))
            for name in ("run_id", *quantile_columns(forecasts))
        }
    )


def deduplicate_sides(side_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per run and horizon, taking each side's values from its lowest run id."""
    return side_rows.groupBy(*keys, "init_time", "horizon_mins").agg(
        *[
            min_by(f"{side}_{name}", f"{side}_run_id").alias(f"{side}_{name}")
            for side in SIDES
            for name in ("run_id", *quantile_columns(side_rows, "base_"))
        ]
    )


def pair_models(
    forecasts: DataFrame, base: str, overlay: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Pair two models of a forecast table. A single aggregation deduplicates and avoids a join."""
    return deduplicate_sides(to_side_columns(forecasts, base, overlay), keys)


def pair_cube_models(
    cube: DataFrame, base: str, overlay: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Pair two models from cube cells. Reruns only fill values missing from earlier files."""
    model = col("model")
    label = col("output_label")
    file_id = col("file_id")
    agg_exprs = []
    for side, side_model in zip(SIDES, (base, overlay)):
        side_file_id = when(model == side_model, file_id)
        agg_exprs.append(F.min(side_file_id).alias(f"{side}_run_id"))
        agg_exprs += [
            min_by("hindcast", when(label == label_value, side_file_id)).alias(
                f"{side}_{name}"
            )
            for name, label_value in OUTPUT_LABELS.items()
        ]
    return (
        cube.filter(model.isin(base, overlay) & label.isin(*OUTPUT_LABELS.values()))
        .filter(col("hindcast").isNotNull())
        .groupBy(*keys, "init_time", "horizon_mins")
        .agg(*agg_exprs)
    )


def has_row(side: str) -> Column:
    """Return whether ``side`` (``base`` or ``overlay``) has a row, even with all-null values."""
    return col(f"{side}_run_id").isNotNull()


def align_models(paired: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep the runs present in the base, including all their horizons from either model."""
    is_base_run = bool_or(has_row("base")).over(Window.partitionBy(*keys, "init_time"))
    return paired.withColumn("_keep", is_base_run).filter("_keep").drop("_keep")


def count_missing_after_alignment(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the runs in which each model's value is null or absent, per series and horizon."""
    columns = [
        f"{side}_{name}"
        for side in SIDES
        for name in quantile_columns(aligned, "base_")
    ]
    run_counts = aligned.groupBy(*keys).agg(count_distinct("init_time").alias("runs"))
    non_null = aligned.groupBy(*keys, "horizon_mins").agg(
        *[count(c).alias(c) for c in columns]
    )
    missing = [(col("runs") - col(name)).alias(f"{name}_missing") for name in columns]
    return non_null.join(run_counts, list(keys)).select(
        *keys, "horizon_mins", "runs", *missing
    )


def _side_has_any(side: str, quantile: str, skip_nulls: bool) -> Column:
    return bool_or(
        col(f"{side}_{quantile}").isNotNull() if skip_nulls else has_row(side)
    )


def find_unweighted_horizons(
    paired: DataFrame,
    keys: Sequence[str] = (),
    weights: Weights = HANDOVER_WEIGHTS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Find the horizons in ``weights`` that only the overlay covers, per series.

    Weights do not apply there, as there is no base to blend with. With ``skip_nulls``, each
    quantile is checked separately and null values count as absent. Such horizons are rare, so the
    result stays small regardless of the number of series.
    """
    flags = {
        f"unweighted_{name}": _side_has_any("overlay", name, skip_nulls)
        & ~_side_has_any("base", name, skip_nulls)
        for name in quantile_columns(paired, "base_")
    }
    return (
        paired.filter(col("horizon_mins").isin(list(weights)))
        .groupBy(*keys, "horizon_mins")
        .agg(*[flag.alias(name) for name, flag in flags.items()])
        .filter(" OR ".join(flags))
    )


def prune_unweighted_horizons(
    unweighted: DataFrame, extra_pairs: DataFrame, keys: Sequence[str], skip_nulls: bool
) -> DataFrame:
    """Clear ``find_unweighted_horizons`` flags for horizons the base covers in ``extra_pairs``."""
    horizon_keys = [*keys, "horizon_mins"]
    quantiles = quantile_columns(extra_pairs, "base_")
    flags = {
        f"unweighted_{name}": ~_side_has_any("base", name, skip_nulls)
        for name in quantiles
    }
    groups = join_summary(extra_pairs, unweighted, horizon_keys, "left_semi").groupBy(
        *horizon_keys
    )
    combined = stack(
        unweighted, groups.agg(*[flag.alias(name) for name, flag in flags.items()])
    )
    return combined.groupBy(*horizon_keys).agg(
        *[bool_and(name).alias(name) for name in flags]
    )


def blend_forecasts(
    aligned: DataFrame,
    keys: Sequence[str] = (),
    weights: Weights = HANDOVER_WEIGHTS,
    unweighted: DataFrame | None = None,
) -> DataFrame:
    """Blend aligned models, keeping the input and weight columns for each blended quantile.

    Non-null overlay values replace the base. At horizons in ``weights`` they are averaged with the
    base instead, which gives null if the base is missing. Weights are not applied to horizons
    flagged in ``unweighted``, which defaults to ``find_unweighted_horizons`` of ``aligned``.
    """
    if unweighted is None:
        unweighted = find_unweighted_horizons(aligned, keys, weights)
    columns = {}
    for name in quantile_columns(aligned, "base_"):
        weight = when(col(f"unweighted_{name}"), None).otherwise(
            scheduled_weight(weights)
        )
        columns |= {f"weight_{name}": weight, name: blended_value(name, weight)}
    return join_summary(
        aligned, unweighted, [*keys, "horizon_mins"], "left"
    ).withColumns(columns)


def overlay_forecasts(aligned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Coalesce the overlay and base values, preferring the overlay, without blending."""
    coalesced = [
        coalesce(f"overlay_{name}", f"base_{name}").alias(name)
        for name in quantile_columns(aligned, "base_")
    ]
    return aligned.select(*keys, "init_time", "horizon_mins", *coalesced)


def build_blend_audit(
    blended: DataFrame, keys: Sequence[str], base_name: str, overlay_name: str
) -> DataFrame:
    """Unpivot ``blend_forecasts`` output to one row per value, with its inputs and ``origin``.

    The origin is a model name, ``weighted``, ``missing`` if neither model had a value, or ``lost``
    if an overlay value was blended with a missing base.
    """

    def build_audit_struct(name: str) -> Column:
        base = col(f"base_{name}")
        overlay = col(f"overlay_{name}")
        origin = (
            when(overlay.isNull() & base.isNull(), "missing")
            .when(overlay.isNull(), base_name)
            .when(col(f"weight_{name}").isNull(), overlay_name)
            .when(base.isNull(), "lost")
            .otherwise("weighted")
        )
        return struct(
            lit(name).alias("quantile_name"),
            overlay.alias(f"{overlay_name}_mw"),
            base.alias(f"{base_name}_mw"),
            col(name).alias("blended_mw"),
            origin.alias("origin"),
        )

    audit_structs = array(
        *[build_audit_struct(name) for name in quantile_columns(blended)]
    )
    return blended.select(*keys, "init_time", "horizon_mins", inline(audit_structs))


def horizon_layout(paired: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect horizon 0 and both models' horizons per series, with a presence flag per side."""
    presence_flags = [bool_or(has_row(side)).alias(f"{side}_has") for side in SIDES]
    return (
        stack(paired, paired.select(*keys, lit(0).alias("horizon_mins")))
        .groupBy(*keys, "horizon_mins")
        .agg(struct("horizon_mins", *presence_flags).alias("horizon"))
        .groupBy(*keys)
        .agg(collect_list("horizon").alias("horizons"))
    )


def align_densely(
    paired: DataFrame, layout: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``align_models``, but every run gets every horizon of its ``horizon_layout``."""
    base_runs = paired.filter(has_row("base")).select(*keys, "init_time").distinct()
    return (
        join_summary(base_runs, layout, keys)
        .select(*keys, "init_time", inline("horizons"))
        .join(paired.hint("merge"), [*keys, "init_time", "horizon_mins"], "left")
    )


def blend_strict(dense: DataFrame, weights: Weights = HANDOVER_WEIGHTS) -> DataFrame:
    """Blend densely aligned models with no fallback: overlay nulls propagate at its horizons."""
    weight = when(col("base_has"), scheduled_weight(weights))

    def blend(name: str) -> Column:
        base = col(f"base_{name}")
        overlay = col(f"overlay_{name}")
        return when(col("overlay_has"), weighted_mean(base, overlay, weight)).otherwise(
            base
        )

    return dense.withColumns(
        {name: blend(name) for name in quantile_columns(dense, "base_")}
    )


def backfill_zero_horizon(
    forecasts: DataFrame, keys: Sequence[str] = (), max_gap_mins: int | None = None
) -> DataFrame:
    """Backfill each run's horizon 0 from the previous run's 30-minute forecast, if available.

    The models do not forecast the period ending at their init time, but the previous run does.
    After a gap, that run's forecast is for an earlier period; ``max_gap_mins`` excludes such stale
    values. Every run gets a horizon 0 row, even if its values remain null.
    """
    return _replace_zero_horizon(
        forecasts, keys, keep_own=True, max_gap_mins=max_gap_mins
    )


def overwrite_zero_horizon(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Like ``backfill_zero_horizon``, but overwrite existing horizon 0 values even with null."""
    return _replace_zero_horizon(forecasts, keys, keep_own=False, max_gap_mins=None)


def find_stale_zero_horizons(
    forecasts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Find runs whose horizon 0 would be backfilled with a forecast for a different period."""
    source_init = col("previous.init_time")
    return (
        _zero_horizon_candidates(forecasts, keys)
        .select(
            *keys,
            "init_time",
            source_init.alias("source_init_time"),
            minutes_between(source_init, "init_time").alias("age_mins"),
            "previous.pred",
        )
        .filter((col("age_mins") != PERIOD_MINS) & col("pred").isNotNull())
    )


def _zero_horizon_candidates(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each run's horizon 0 values (``own_*``) and the ``previous`` run's 30-minute ones."""
    quantiles = quantile_columns(forecasts)
    horizon = col("horizon_mins")
    runs = forecasts.groupBy(*keys, "init_time").agg(
        *[
            F.max(when(horizon == 0, col(name))).alias(f"own_{name}")
            for name in quantiles
        ],
        *[
            F.max(when(horizon == PERIOD_MINS, col(name))).alias(name)
            for name in quantiles
        ],
    )
    return with_previous(runs, keys, "init_time", ["init_time", *quantiles])


def _replace_zero_horizon(
    forecasts: DataFrame, keys: Sequence[str], keep_own: bool, max_gap_mins: int | None
) -> DataFrame:
    previous = col("previous")
    if max_gap_mins is not None:
        gap_mins = minutes_between(previous["init_time"], "init_time")
        previous = when(gap_mins <= max_gap_mins, previous)
    filled = [
        (coalesce(previous[name], f"own_{name}") if keep_own else previous[name]).alias(
            name
        )
        for name in quantile_columns(forecasts)
    ]
    horizon = lit(0).alias("horizon_mins")
    zero_df = _zero_horizon_candidates(forecasts, keys).select(
        *keys, "init_time", horizon, *filled
    )
    return (
        forecasts.filter(col("horizon_mins") != 0)
        .select(*zero_df.columns)
        .unionByName(zero_df)
    )


def select_side(paired: DataFrame, side: str, keys: Sequence[str] = ()) -> DataFrame:
    """Select the ``base`` or ``overlay`` side of paired models as a plain forecast table."""
    values = [
        col(f"{side}_{name}").alias(name) for name in quantile_columns(paired, "base_")
    ]
    return paired.select(*keys, "init_time", "horizon_mins", *values)


def splice_at_cutover(
    history: DataFrame, blended: DataFrame, cutover: TimestampLike
) -> DataFrame:
    """Union ``history`` rows before the cutover with ``blended`` rows at or after it.

    The added ``blended`` column is true for the latter.
    """
    before_cutover = col("init_time") < instant(cutover)
    spliced = history.filter(before_cutover).unionByName(
        blended.filter(~before_cutover)
    )
    return spliced.withColumn("blended", ~before_cutover)
