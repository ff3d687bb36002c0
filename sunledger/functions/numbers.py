"""Parsing, cleaning and safe arithmetic for numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, nanvl, nullif, try_divide, when

from sunledger.functions.columns import ColumnOrName, as_column

# Forecasts at or below these fractions of installed capacity are treated as night-time noise.
# The legacy quantile delivery has always used the second value.
NIGHT_THRESHOLD = 0.000234
QUANTILE_DELIVERY_NIGHT_THRESHOLD = 0.000244

_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent; invalid or non-finite values become null."""
    # Validate before casting: a failed cast throws internally, which is slow.
    number = when(as_column(text).rlike(_NUMBER_PATTERN), as_column(text)).cast(
        "double"
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since aggregates skip nulls but propagate NaN."""
    return nanvl(value, lit(None).cast("double"))


def clamp_night(fraction: ColumnOrName, threshold: float = NIGHT_THRESHOLD) -> Column:
    """Zero a capacity fraction at or below the threshold, negatives included. Null stays null."""
    fraction = as_column(fraction)
    return when(fraction <= threshold, 0.0).otherwise(fraction)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def capacity_utilisation(
    generation: ColumnOrName = "generation_mw", capacity: ColumnOrName = "capacity_mwp"
) -> Column:
    """Return generation as an uncapped percentage of effective capacity."""
    return percent_of(generation, capacity)


def for_ranking(mean: ColumnOrName) -> Column:
    """Round a mean to 13 significant digits for deterministic ranking.

    The low-order bits of a distributed sum depend on summation order. Rounding makes equal means
    tie, so their rank depends on the explicit tie-breaker rather than on partitioning.
    """
    return format_string("%.12e", mean).try_cast("double")
