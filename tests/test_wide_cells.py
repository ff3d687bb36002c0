"""Tests for duplicate and missing cells when converting to and from wide format."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import collect_set, lit, struct

from sunledger.operators import wide
from sunledger.schemas import SERIES
from tests.support import at, forecasts, make_df, make_wide_lines, collect_sorted

LINES_SCHEMA = "backtest_id long, model string, line_no long, line_text string"
WIDE_FILE_LINES = make_wide_lines(
    "a",
    "Init Time,1 Hour Forecast,2 Hour Forecast,p10 2 Hour Forecast,2.0 Hour Forecast",
    f"{at(0)},1,,3,4",
    f"{at(30)},,6,,8",
    f"{at(90)}+01:00,9,10,11,12",
    f"{at(60)},nan,13",
    "NaT,14,15,16,17",
    "NaT,14,15,16,17",
)


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_keeps_first_non_null_value_across_duplicate_lines_and_header_variants(
    request, session
):
    result_df = wide.wide_to_forecasts(
        make_df(request.getfixturevalue(session), LINES_SCHEMA, WIDE_FILE_LINES), SERIES
    )
    assert collect_sorted(result_df, "init_time", "horizon_mins", "pred", "p10") == [
        (at(0), 60, 1, None),
        (at(0), 120, 4, 3),
        (at(30), 60, 9, None),
        (at(30), 120, 6, 11),
        (at(60), 120, 13, None),
    ]


def test_only_potential_duplicate_cells_are_aggregated(spark, monkeypatch):
    observation = Observation()
    original_first_values = wide._first_values
    cells = collect_set(struct("init_time", "horizon_mins")).alias("cells")
    monkeypatch.setattr(
        wide,
        "_first_values",
        lambda df, keys: original_first_values(df.observe(observation, cells), keys),
    )
    wide.wide_to_forecasts(
        make_df(spark, LINES_SCHEMA, WIDE_FILE_LINES), SERIES
    ).collect()
    expected = [(at(0), 120), (at(30), 60), (at(30), 120), (at(60), 120)]
    assert sorted(map(tuple, observation.get["cells"])) == expected


def test_pivot_aligns_unordered_and_missing_horizons_with_header(spark):
    rows = [(at(0), 600, 3.0), (at(0), 30, 1.0), (at(30), 60, 2.0), (at(30), 30, None)]
    wide_text = wide.pivot_to_wide(
        forecasts(spark, rows).withColumn("model", lit("a")), ["model"]
    )
    header = "Init Time,0.5 Hour Forecast,1.0 Hour Forecast,10.0 Hour Forecast"
    assert collect_sorted(wide_text.headers, "line_text") == [(header,)]
    cells = [
        line.partition(",")[2]
        for (line,) in collect_sorted(wide_text.runs, "line_text")
    ]
    assert cells == ["1.0,,3.0", ",2.0,"]
