"""Tests for balanced range partitioning based on row counts per init time."""

from collections import Counter

import pandas as pd
import pytest

from sunledger.operators.ranges import assign_balanced_ranges, assign_series_ranges
from sunledger.sources import csv_files
from tests.support import make_df, collect_sorted

ORDER = ["init", "horizon"]
SMALL_SERIES = [(f"s{series}", init, 1) for series in range(30) for init in range(20)]
SHAPES = {
    "one long series": [
        ("main", init, horizon) for init in range(360) for horizon in range(5)
    ],
    "one crowded run": [("main", 7, horizon) for horizon in range(1790)]
    + [("main", 8, 1)] * 10,
    "unknown times": [("main", None, [None, 1, 2][n % 3]) for n in range(1799)]
    + [("main", 1, 1)],
}


def table(spark, rows):
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    df = make_df(spark, "series string, init int, horizon int, value int", indexed_rows)
    return df, df.groupBy("series", "init").count().withColumnRenamed(
        "count", "row_count"
    )


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
@pytest.mark.parametrize("shape", SHAPES)
def test_ranges_are_balanced_and_preserve_series_order(request, session, shape):
    df, counts_df = table(
        request.getfixturevalue(session), SHAPES[shape] + SMALL_SERIES
    )
    ranged_df, num_ranges = assign_balanced_ranges(df, counts_df, ["series"], ORDER, 8)

    actual = collect_sorted(ranged_df, "series", *ORDER, "range_no")
    range_sizes = Counter(row[-1] for row in actual)
    assert (
        num_ranges == 8
        and sorted(range_sizes) == list(range(8))
        and range_sizes.total() == 2400
    )
    assert all(250 <= size <= 350 for size in range_sizes.values())
    assignments = [(row[0], row[-1]) for row in actual]
    assert assignments == sorted(assignments)


def test_series_ranges_are_independent_of_other_series(spark):
    main_rows = [("main", init, horizon) for init in range(5) for horizon in range(2)]
    for other_rows in ([], SMALL_SERIES):
        ranged_df = assign_series_ranges(
            *table(spark, main_rows + other_rows), ["series"], ORDER, 4
        )
        actual = collect_sorted(
            ranged_df.filter("series = 'main' AND horizon = 1"), "init", "range_no"
        )
        assert actual == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2)]
    assert (
        assign_balanced_ranges(*table(spark, []), ["series"], ORDER, 8)[0].count() == 0
    )


def test_write_csv_with_counts_produces_balanced_sorted_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LEAST_ROWS_PER_TASK", 1)
    df, counts_df = table(
        spark, [("mä in", *row[1:]) for row in SHAPES["one long series"]]
    )
    shuffled_df = df.repartition(7)
    csv_files.write_csv(
        shuffled_df, str(tmp_path / "csv"), ["series"], ORDER, counts=counts_df
    )
    part_values = [
        pd.read_csv(part).value.tolist() for part in sorted(tmp_path.rglob("part-*"))
    ]
    assert part_values == [list(range(start, start + 600)) for start in (0, 600, 1200)]
