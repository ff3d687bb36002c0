"""Time arithmetic on ``timestamp_ntz`` values in UTC.

``timestampdiff``, ``date_trunc`` and ``date_format`` use the session time zone and give wrong
results around DST transitions, so they are never applied to a timestamp here.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    length,
    lit,
    lpad,
    make_date,
    unix_date,
    unix_micros,
    unix_timestamp,
    when,
)

from sunledger.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | str

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def as_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is assumed UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def add_minutes(time: ColumnOrName, minutes: ColumnOrName | int) -> Column:
    """Add a whole number of minutes to ``time``."""
    minutes_col = lit(minutes) if isinstance(minutes, int) else as_column(minutes)
    return as_column(time) + expr("INTERVAL '1' MINUTE") * minutes_col


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return Unix seconds. For ``timestamp_ntz`` this is one division, in any session time zone."""
    return unix_timestamp(time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole seconds; several times faster than interval arithmetic."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole minutes, as a bigint."""
    return (seconds_between(start, end) / 60).cast("long")


def horizon_mins(init_time: ColumnOrName, target_time: ColumnOrName) -> Column:
    """Return the forecast horizon in whole minutes."""
    return minutes_between(init_time, target_time).try_cast("int")


def horizon_hours(init_time: ColumnOrName, target_time: ColumnOrName) -> Column:
    """Return the forecast horizon in fractional hours."""
    return seconds_between(init_time, target_time) / 3600


def to_utc(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``T``, ``Z`` or offset; null if malformed."""
    text = as_column(text)
    sign = text.substr(20, 1)
    hours, minutes = (concat(sign, text.substr(pos, 2)).cast("int") for pos in (21, 24))
    offset = when(length(text) > 20, hours * 60 + minutes).otherwise(0)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    return when(text.rlike(_TIMESTAMP_PATTERN), add_minutes(local_time, -offset))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    one_microsecond = expr("INTERVAL '0.000001' SECOND")
    return instant("1970-01-01") + one_microsecond * unix_micros(timestamp)


def utc_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return concat(as_column(time).cast("string"), lit("+00:00"))


def to_utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(time).cast("date")


def year_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    year = F.year(time).cast("string")
    month = F.month(time).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def week_index(time: ColumnOrName) -> Column:
    """Return whole weeks since the Unix epoch, used to bucket long time series."""
    return floor(unix_date(to_utc_date(time)) / 7)


def month_name(month_no: ColumnOrName) -> Column:
    """Return the name for a month number, e.g. ``January`` for 1."""
    return date_format(make_date(lit(2000), month_no, lit(15)), "MMMM")
