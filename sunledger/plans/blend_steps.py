"""Blend pipeline steps shared by several jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sunledger.functions.times import TimestampLike
from sunledger.operators import blend, combine
from sunledger.operators.blend import Weights
from sunledger.operators.forecasts import (
    drop_empty_rows,
    filter_init_window,
    init_within,
)
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, INTRADAY, INTRADAY_NOSAT
from sunledger.session import run_concurrently
from sunledger.workspace import materialise, checkpoint_with_size, get_checkpoint_bytes

# Init time window of the current backtest.
WINDOW_START = "2019-01-01 00:00"
WINDOW_END = "2024-01-01 00:00"
# Intraday blend cutovers and last init time of the legacy releases.
QUANTILE_CUTOVER = "2018-01-01 03:00"
POINT_CUTOVER = "2020-01-01 03:00"
HISTORY_END = "2022-08-08 08:00"


@dataclass(frozen=True)
class Blender:
    """Blend paired models with a shared configuration and report missing values to ``outputs``.

    See ``find_unweighted_horizons`` for ``needs_value`` and ``backfill_zero_horizon`` for
    ``max_gap_mins``.
    """

    outputs: Outputs
    weights: Weights
    keys: Sequence[str] = BACKTEST
    needs_value: bool = False
    max_gap_mins: int | None = None

    def within(
        self,
        paired: DataFrame,
        start: TimestampLike,
        end: TimestampLike,
        all_runs: DataFrame | None = None,
    ) -> DataFrame:
        """Blend the runs with init times in ``[start, end)``, dropping rows with no values."""
        return self.blend(*self.align(paired, init_within(start, end), all_runs))

    def after_cutover(
        self, paired: DataFrame, cutover: TimestampLike, end: TimestampLike
    ) -> DataFrame:
        """Return base forecasts before ``cutover``, then blended ones through ``end`` inclusive."""
        aligned, unweighted = self.align(
            paired, init_within(None, end, include_end=True)
        )
        history = drop_empty_rows(blend.select_side(aligned, "base", self.keys))
        blended = self.blend(filter_init_window(aligned, cutover, None), unweighted)
        return blend.splice_at_cutover(history, blended, cutover)

    def strictly_after_cutover(
        self, paired: DataFrame, cutover: TimestampLike, end: TimestampLike
    ) -> DataFrame:
        """Like ``after_cutover``, but without fallback and with a row for every horizon."""
        paired = materialise(paired)
        selected_runs = filter_init_window(paired, None, end, include_end=True)
        layout = blend.horizon_layout(paired, self.keys)
        dense = materialise(blend.align_densely(selected_runs, layout, self.keys))
        post_cutover = blend.blend_strict(
            filter_init_window(dense, cutover, None), self.weights
        )
        blended = blend.overwrite_zero_horizon(post_cutover, self.keys)
        return blend.splice_at_cutover(
            blend.select_side(dense, "base", self.keys), blended, cutover
        )

    def align(
        self, paired: DataFrame, run_filter: Column, all_runs: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the aligned runs matching ``run_filter``, and the unweighted horizons.

        Whether a weight applies is determined from ``all_runs``, which defaults to ``paired``. Runs
        outside the filter are read only if the selected runs leave candidate unweighted horizons.
        """
        aligned = materialise(blend.align_models(paired.filter(run_filter), self.keys))
        candidates = checkpoint_with_size(
            blend.find_unweighted_horizons(
                aligned, self.keys, self.weights, self.needs_value
            )
        )
        if not get_checkpoint_bytes(candidates):
            return aligned, candidates
        excluded_runs = (paired if all_runs is None else all_runs).filter(~run_filter)
        weighted_rows = excluded_runs.filter(
            col("horizon_mins").isin(list(self.weights))
        )
        return aligned, blend.prune_unweighted_horizons(
            candidates, weighted_rows, self.keys, self.needs_value
        )

    def blend(self, aligned: DataFrame, unweighted: DataFrame) -> DataFrame:
        """Report missing values, blend, backfill horizon 0 and drop rows with no values."""

        def report_missing() -> None:
            missing_counts = blend.count_missing_after_alignment(aligned, self.keys)
            self.outputs.reports(missing_before_blend=missing_counts)

        def blend_and_backfill() -> DataFrame:
            blended = blend.blend_forecasts(
                aligned, self.keys, self.weights, unweighted
            )
            return blend.backfill_zero_horizon(blended, self.keys, self.max_gap_mins)

        return drop_empty_rows(
            run_concurrently(aligned.sparkSession, report_missing, blend_and_backfill)[
                1
            ]
        )


def load_variant_runs(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Load the runs of both intraday variants and report overlapping init times."""
    runs = inputs.table("model_forecasts").filter(
        col("model").isin(INTRADAY, INTRADAY_NOSAT)
    )
    variant = col("model") == INTRADAY
    overlaps = combine.find_overlapping_inits(
        runs, BACKTEST, batch=variant, init="init_time"
    )
    outputs.findings(
        "inits_in_both_variants", overlaps.select(*BACKTEST, "init_time"), logging.INFO
    )
    return runs
