"""Steps that build a regional grid in a directory, or incrementally update an existing one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from sunledger.functions.times import TimestampLike, as_utc, year_month
from sunledger.operators import grid
from sunledger.operators.grid import REGION_MONTH
from sunledger.operators.joins import join_summary, stack
from sunledger.plans.outputs import Outputs
from sunledger.schemas import REGION
from sunledger.session import run_concurrently
from sunledger.sources.grids import CELLS, VALID_READINGS, GridTimeRange, StoredGrid
from sunledger.workspace import materialise, checkpoint_summary

# An empty readings table has no time range. The value is arbitrary, as no rows are generated.
PLACEHOLDER_TIME = "1970-01-01"


def _time_bounds() -> list[Column]:
    return [agg_fn("datetime_gmt").cast("string") for agg_fn in (F.min, F.max)]


class GridBuilder:
    """Merges incoming readings into the grid in a job's output directory."""

    def __init__(
        self,
        landed: DataFrame,
        outputs: Outputs,
        start: TimestampLike | None,
        end: TimestampLike | None,
        expected_regions: Sequence[int],
    ) -> None:
        self._spark = landed.sparkSession
        self._landed = landed
        self._outputs = outputs
        self._start = start
        self._end = end
        self._expected_regions = expected_regions
        self._store = StoredGrid(self._spark, outputs.folder)

    def build(self) -> DataFrame:
        """Write the changed region-months and return the full stored grid."""
        store = self._store
        readings, states, time_range = (
            self._changes() if store.builds else self._everything()
        )
        changed = states.filter(col("build") == store.next_build)
        unusable = states.filter(~grid.is_usable()).select(*REGION, "status").distinct()

        def write_cells() -> None:
            store.write(
                CELLS,
                grid.build_region_grid(
                    readings, changed, time_range.start, time_range.end
                ),
            )

        reports = self._outputs.for_new_reports()
        run_concurrently(
            self._spark,
            write_cells,
            lambda: store.write_states(states),
            lambda: reports.findings("unusable_regions", unusable),
        )
        return store.finish(time_range).read().drop("year_month")

    def _span(self, *reading_times: str | None) -> GridTimeRange:
        timestamps = list(filter(None, reading_times))
        first = min(timestamps, default=None)
        last = max(timestamps, default=None)
        bounds = (
            self._start or first or PLACEHOLDER_TIME,
            self._end or last or PLACEHOLDER_TIME,
        )
        return GridTimeRange(first, last, *[str(as_utc(ts)) for ts in bounds])

    def _states(self, time_range: GridTimeRange, *summaries: DataFrame) -> DataFrame:
        if self._expected_regions:
            expected = explode(lit(list(self._expected_regions))).alias("gsp_id")
            summaries += (self._spark.range(1).select(expected),)
        first = time_range.first or time_range.start
        last = time_range.last or time_range.end
        return grid.build_month_states(
            stack(*summaries), first, last, time_range.start, time_range.end
        )

    def _everything(self) -> tuple[DataFrame, DataFrame, GridTimeRange]:
        """Initial build: write all valid readings and return them with all states and the time range."""
        observation = Observation()
        valid = grid.valid_readings(self._landed).observe(observation, *_time_bounds())
        readings = self._store.write(VALID_READINGS, valid)
        time_range = self._span(*observation.get.values())
        states = self._states(
            time_range, grid.summarise_months(readings, time_range.start)
        )
        return (
            readings,
            checkpoint_summary(states.withColumn("build", lit(0))),
            time_range,
        )

    def _changes(self) -> tuple[DataFrame, DataFrame, GridTimeRange]:
        """Incremental build: write readings for changed states and return them with all states and the time range.

        Stored readings are scanned only for months with incoming data or a changed state.
        """
        store = self._store
        previous_range = self._store.span()
        incoming_months = (
            self._landed.groupBy(year_month("datetime_gmt"))
            .agg(*_time_bounds())
            .collect()
        )
        incoming_times = [ts for _, *bounds in incoming_months for ts in bounds]
        time_range = self._span(
            previous_range.first, previous_range.last, *incoming_times
        )
        previous_states = store.states()
        affected_months = {month for month, *_ in incoming_months}
        reusable_states = previous_states
        if time_range.start != previous_range.start:
            affected_months = affected_months | _collect_months(previous_states)
            reusable_states = previous_states.limit(0)

        combined = stack(
            store.read(VALID_READINGS, affected_months),
            grid.valid_readings(self._landed),
        )
        merged = materialise(grid.valid_readings(combined))
        reusable_summary = when(
            ~col("year_month").isin(*affected_months), col("outline")
        ).alias("outline")
        summaries = grid.summarise_months(
            merged, time_range.start
        ), previous_states.select(*REGION_MONTH, reusable_summary)
        states = checkpoint_summary(
            _with_build(
                self._states(time_range, *summaries), reusable_states, store.next_build
            )
        )

        changed = states.filter(col("build") == store.next_build).select(*REGION_MONTH)
        readings = stack(
            merged,
            store.read(VALID_READINGS, _collect_months(changed) - affected_months),
        )
        readings_to_write = join_summary(readings, changed, REGION_MONTH, "left_semi")
        return store.write(VALID_READINGS, readings_to_write), states, time_range


def _collect_months(states: DataFrame) -> set[str]:
    return {month for (month,) in states.select("year_month").distinct().collect()}


def _with_build(
    states: DataFrame, previous_states: DataFrame, current_build: int
) -> DataFrame:
    """Add a ``build`` column: the previous build for unchanged states, otherwise ``current_build``."""
    state_struct = struct(*states.columns).alias("state")
    stored = previous_states.select(state_struct, "build").hint("merge")
    matched = states.select(state_struct).join(stored, "state", "left")
    return matched.select(
        "state.*", coalesce("build", lit(current_build)).alias("build")
    )
