"""Column names, labels and table schemas shared across the library.

All timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERIOD_MINS = 30
PERIOD_HOURS = PERIOD_MINS / 60
NATIONAL_GSP_ID = 0

# Series keys: the columns that identify a backtest, a model within a backtest, or a region.
BACKTEST = ("backtest_id",)
SERIES = ("backtest_id", "model")
REGION = ("gsp_id",)

# Model names in the input tables.
INTRADAY = "intraday"
INTRADAY_NOSAT = "intraday_nosat"
DAY_AHEAD = "day_ahead"
LONG_RANGE = "long_range"
HOURLY = "hourly"
# The hourly model outputs fractions of capacity. It is written under this name once converted to MW.
HOURLY_IN_MW = "hourly_mw"

# The central forecast and its percentiles, with their names in model output and in deliveries.
QUANTILES = ("pred", "p10", "p90")
OUTPUT_LABELS = {
    "pred": "forecast_mw",
    "p10": "forecast_mw_plevel_10",
    "p90": "forecast_mw_plevel_90",
}
DELIVERY_NAMES = {
    "p10": "generation_mw_p10",
    "p90": "generation_mw_p90",
    "pred": "generation_mw",
}

CREATED = "forecasting_creation_datetime_utc"
START = "start_datetime_utc"
END = "end_datetime_utc"
DELIVERY_TIMES = (CREATED, START, END)
DELIVERY_MEASURES = ("capacity_mwp", *DELIVERY_NAMES.values())
DELIVERY_COLUMNS = (*DELIVERY_TIMES, *DELIVERY_MEASURES)
READING_MEASURES = ("generation_mw", "capacity_mwp", "installedcapacity_mwp")

# Sort order for written forecast tables and deliveries.
RUN_ORDER = ("init_time", "horizon_mins")
DELIVERY_ORDER = (CREATED, END)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEASURES = dict.fromkeys(READING_MEASURES, DOUBLE)
_DELIVERY = dict.fromkeys(DELIVERY_TIMES, TIME) | dict.fromkeys(
    DELIVERY_MEASURES, DOUBLE
)

DELIVERY = make_schema(**_DELIVERY)
ACTUALS = make_schema(start_datetime_utc=TIME, end_datetime_utc=TIME, **_MEASURES)
GRID = make_schema(datetime_gmt=TIME, gsp_id=LONG, **_MEASURES)
READINGS = make_schema(gsp_id=LONG, datetime_gmt=TIME, **_MEASURES, updated_gmt=TIME)
CUBE = make_schema(
    file_id=LONG,
    backtest_id=LONG,
    model=STRING,
    init_time=TIME,
    horizon_mins=INT,
    gsp_id=LONG,
    output_label=STRING,
    hindcast=DOUBLE,
)

INPUT_TABLES = {
    "run_cells": make_schema(
        file_id=LONG,
        backtest_id=LONG,
        model=STRING,
        init_time_utc=TIME,
        target_datetime_utc=TIME,
        gsp_id=LONG,
        output_label=STRING,
        hindcast=DOUBLE,
    ),
    "run_files": make_schema(
        file_id=LONG,
        backtest_id=LONG,
        model=STRING,
        file_path=STRING,
        file_bytes=BINARY,
    ),
    "cube_slabs": make_schema(
        slab_id=LONG,
        backtest_id=LONG,
        forecast_init_time=TIME,
        init_time_utc=TIME,
        gsp_id=LONG,
        output_label=BINARY,
        horizon_mins=ArrayType(INT),
        hindcast=ArrayType(DOUBLE),
    ),
    "model_forecasts": make_schema(
        run_id=LONG,
        backtest_id=LONG,
        model=STRING,
        init_time=TIME,
        horizon_mins=INT,
        **dict.fromkeys(QUANTILES, DOUBLE),
    ),
    "shard_rows": make_schema(
        backtest_id=LONG,
        file_name=STRING,
        line_no=LONG,
        init_time=TIME,
        **dict.fromkeys(QUANTILES, DOUBLE),
    ),
    "wide_lines": make_schema(
        backtest_id=LONG, model=STRING, line_no=LONG, line_text=STRING
    ),
    "deliveries": make_schema(
        backtest_id=LONG, model=STRING, batch_no=INT, **_DELIVERY
    ),
    "delivery_lines": make_schema(
        backtest_id=LONG, file_name=STRING, line_no=LONG, line_text=STRING
    ),
    "region_readings": READINGS,
    "national_readings": READINGS,
    "model_releases": make_schema(
        model=STRING,
        forecast_version=STRING,
        model_name_1=STRING,
        model_version_1=STRING,
        model_name_2=STRING,
        model_version_2=STRING,
    ),
}
