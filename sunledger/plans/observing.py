"""Jobs that prepare and validate observed generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.times import TimestampLike
from sunledger.operators import observations
from sunledger.plans.grid_steps import PLACEHOLDER_TIME, GridBuilder
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import END
from sunledger.workspace import materialise


def _time_range(readings: DataFrame) -> tuple[TimestampLike, TimestampLike]:
    min_time, max_time = readings.agg(
        F.min("datetime_gmt"), F.max("datetime_gmt")
    ).first()
    return min_time or PLACEHOLDER_TIME, max_time or PLACEHOLDER_TIME


def prepare_national_actuals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated national readings as a CSV of observed periods, and read it back.

    The latest revision of each period is kept, even if its values are null. Missing periods are
    not filled.
    """
    actuals = observations.normalise_actuals(
        Inputs(spark, input_dir).table("national_readings")
    )
    return Outputs(spark, input_dir, output_dir).csv("actuals", actuals, order=[END])


def build_region_grid(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    expected_regions: Sequence[int] = (),
) -> DataFrame:
    """Write regional readings as a dense, forward-filled half-hourly grid.

    The grid spans the readings unless ``start`` or ``end`` is given, and covers their regions and
    any ``expected_regions``. A region with no reading in the first half hour, or with a duplicate
    reading, is reported and zero-filled. Returns the grid, which is partitioned by month.

    Rerun with the same output to load new readings incrementally; previously loaded readings can
    be omitted or safely resupplied. A region's month is written only if its readings, carried-over
    reading, status or length have changed, and the result matches a full rebuild.
    """
    outputs = Outputs(spark, input_dir, output_dir)
    raw_readings = Inputs(spark, input_dir).table("region_readings")
    return GridBuilder(raw_readings, outputs, start, end, expected_regions).build()


def reading_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the intervals in which a region has no usable reading, which a filled grid would hide.

    If a region stops reporting before the table's latest timestamp, it has an open outage up to
    that timestamp.
    """
    readings = Inputs(spark, input_dir).region_readings()
    trimmed = materialise(observations.trim_contiguous_readings(readings))
    return observations.find_outages(trimmed, until=_time_range(trimmed)[1])


def national_against_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the national estimate with the sum of the regions for each day.

    The two are estimated separately. Only periods present in both are compared; when regions are
    missing, utilisation remains comparable but energy does not.
    """
    return observations.reconcile_national(Inputs(spark, input_dir).region_readings())
