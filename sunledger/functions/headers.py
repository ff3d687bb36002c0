"""Column headers of wide forecast files, such as ``p10 7.5 Hour Forecast``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from sunledger.functions.columns import ColumnOrName, as_column

# Header literals of the wide format.
INIT_HEADER = "Init Time"
FORECAST_HEADER_SUFFIX = "Hour Forecast"

_HEADER_PATTERN = rf"\A(?:(p10|p90) )?(\d+(?:\.\d+)?) {FORECAST_HEADER_SUFFIX}\z"


def _extract_hours(header: Column) -> Column:
    return regexp_extract(header, _HEADER_PATTERN, 2).try_cast("decimal(34,24)")


def _build_header(quantile_name: Column, hours: Column) -> Column:
    prefix = when(quantile_name != "pred", quantile_name)
    return concat_ws(" ", prefix, hours.cast("string"), lit(FORECAST_HEADER_SUFFIX))


def parse_header(header: ColumnOrName) -> Column:
    """Parse a forecast header into a ``quantile_name``, ``horizon_mins`` struct, or null."""
    header = as_column(header)
    prefix = regexp_extract(header, _HEADER_PATTERN, 1)
    minutes = F.round(_extract_hours(header) * 60).try_cast("int")
    quantile_name = when(prefix == "", "pred").otherwise(prefix)
    parsed = struct(quantile_name.alias("quantile_name"), minutes.alias("horizon_mins"))
    return when(minutes.isNotNull(), parsed)


def format_header(
    quantile_name: ColumnOrName, minutes: ColumnOrName, trim_zero: bool = False
) -> Column:
    """Format a quantile and horizon as a header. ``trim_zero`` writes ``7.0`` as ``7``."""
    hours = (as_column(minutes) / 60).cast("string")
    if trim_zero:
        hours = regexp_replace(hours, r"\.0\z", "")
    return _build_header(as_column(quantile_name), hours)


def normalise_header(header: ColumnOrName) -> Column:
    """Reformat the hours to one decimal place, leaving non-forecast headers unchanged."""
    header = as_column(header)
    parsed = parse_header(header)
    normalised = _build_header(
        parsed["quantile_name"], F.round(_extract_hours(header), 1)
    )
    return when(parsed.isNotNull(), normalised).otherwise(header)
