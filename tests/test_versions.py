"""Tests for multiple published versions of a model. Observed generation is 10 MW in every period."""

import pytest

from sunledger.plans.delivering import (
    append_delivery_batches,
    publish_versioned_deliveries,
)
from sunledger.plans.inputs import Inputs
from sunledger.plans.release import release_backtest
from sunledger.plans.verifying import compare_published_releases
from sunledger.plans.versioning import diff_release_versions
from sunledger.schemas import CREATED, END
from tests.support import (
    NAN,
    at,
    cell,
    read_csv_rows,
    delivered,
    reading_row,
    collect_sorted,
    write_tables,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def observed(tmp_path) -> str:
    readings = [
        reading_row(at(day * MINUTES_PER_DAY + minute), 10.0)
        for day in range(9)
        for minute in (0, 30, 60)
    ]
    return write_tables(tmp_path / "observed", national_readings=readings)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a published CSV for a version of model ``m``, one row per given day."""

    def write_version(
        version: str, values_by_day: dict[int, float], folder: str = "out"
    ) -> str:
        start_date, end_date = (
            at(day * MINUTES_PER_DAY).date()
            for day in (min(values_by_day), max(values_by_day))
        )
        name = f"forecast_v={version}__model_name_1=n__start_date={start_date}__end_date={end_date}.csv"
        file = tmp_path / folder / "published/backtest_id=1/model=m" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        lines = [
            f"{at(day * MINUTES_PER_DAY)},{at(day * MINUTES_PER_DAY + 30)},{value}"
            for day, value in values_by_day.items()
        ]
        file.write_text("\n".join([f"{CREATED},{END},generation_mw", *lines]))
        return str(tmp_path / folder)

    return write_version


def read_published_series(spark, *folders: str) -> list[tuple]:
    deliveries_df = Inputs(spark, ",".join(folders)).table("deliveries")
    return collect_sorted(deliveries_df, "model", "batch_no", "generation_mw")


def test_versions_with_same_or_shorter_date_range_are_read_and_scored_separately(
    spark, land, observed
):
    folder = land("1", {0: 11, 1: 12, 2: 13})
    land("2", {0: 21, 1: 22, 2: 23})
    land("3", {1: 12})

    scores_df = compare_published_releases(spark, f"{folder},{observed}")

    columns = ("model", "forecast_version", "inits", "common_inits", "mae_0_36")
    expected = [("m@1", "1", 3, 1, 2), ("m@2", "2", 3, 1, 12), ("m@3", "3", 1, 1, 2)]
    assert collect_sorted(scores_df, *columns) == expected
    assert [row[0] for row in read_published_series(spark, folder)] == ["m@1"] * 3 + [
        "m@2"
    ] * 3 + ["m@3"]


def test_file_is_skipped_only_if_another_contains_all_its_rows(spark, land):
    short = land("1", {0: 11, 1: 12}, "short")
    extended = [
        land("1", {0: 11, 1: 12, 2: 13}, name) for name in ("extended", "copied")
    ]
    assert read_published_series(spark, short, *extended) == [
        ("m", 1, 11),
        ("m", 1, 12),
        ("m", 1, 13),
    ]

    revised = land("1", {0: 11, 1: 99, 2: 13}, "revised")
    expected = [
        ("m@1#1", 1, 11),
        ("m@1#1", 1, 12),
        *[("m@1#2", 1, value) for value in (11, 13, 99)],
    ]
    assert read_published_series(spark, short, revised) == expected


def test_partially_overlapping_files_are_separate_series_and_disjoint_files_are_batches(
    spark, land, observed
):
    early = land("1", {0: 11, 1: 12}, "early")
    late = land("1", {2: 13}, "late")
    assert read_published_series(spark, late, early) == [
        ("m", 1, 11),
        ("m", 1, 12),
        ("m", 2, 13),
    ]

    overlapping = land("1", {1: 15, 2: 13}, "overlapping")
    assert [row[0] for row in read_published_series(spark, early, overlapping)] == [
        "m@1#1"
    ] * 2 + ["m@1#2"] * 2
    scores_df = compare_published_releases(spark, f"{early},{overlapping},{observed}")
    assert collect_sorted(scores_df, "model", "common_inits", "mae_0_8") == [
        ("m@1#1", 1, 2),
        ("m@1#2", 1, 5),
    ]


def test_files_with_same_name_and_different_rows_are_separate_versions(
    spark, land, observed
):
    folders = f"{land('1', {0: 11}, 'here')},{land('1', {0: 14}, 'there')},{observed}"
    assert collect_sorted(compare_published_releases(spark, folders), "mae_0_8") == [
        (1,),
        (4,),
    ]
    columns = ("batch_a", "batch_b", "runs_changed", "mae_a", "mae_b")
    assert collect_sorted(diff_release_versions(spark, folders), *columns) == [
        (1, 2, 1, 1, 4)
    ]


def test_consecutive_versions_are_concatenated_unless_they_overlap(spark, land):
    folder = land("9b", {2: 13})
    land("9a", {0: 11, 1: 12})
    combined_df = append_delivery_batches(spark, folder, join_as="9c")
    assert collect_sorted(combined_df, "model", "generation_mw") == [
        ("9c", 11),
        ("9c", 12),
        ("9c", 13),
    ]
    land("10", {2: 14, 3: 15})
    assert append_delivery_batches(spark, folder, join_as="9c").count() == 0


def test_release_extends_version_listed_in_model_releases(
    spark, land, observed, tmp_path
):
    def run_release(version):
        runs_folder = write_tables(
            tmp_path / f"runs{version}",
            run_cells=[cell(1, "day_ahead", at(5 * MINUTES_PER_DAY), 30, 50.0)],
            model_releases=[("m", version, "n", "1", None, None)],
        )
        release_backtest(
            spark, f"{runs_folder},{folder},{observed}", tmp_path / version, model="m"
        )
        return [row[-1] for row in read_csv_rows(tmp_path / version / "published")[1:]]

    folder = land("1", {0: 11})
    land("2", {0: 21})
    assert run_release("1") == ["11.0", "50.0"]
    with pytest.raises(ValueError, match="several publications of m"):
        run_release("3")


def test_version_diff_compares_each_run_as_a_multiset_of_rows(
    spark, harsh_spark, observed, tmp_path
):
    def make_run(model, day, *values, batch=1):
        return [
            delivered(model, at(day * MINUTES_PER_DAY), 30, value, batch)
            for value in values
        ]

    rows = (
        make_run("a", 0, 0.0, NAN)
        + make_run("a", 1, 12.0, 12.0)
        + make_run("a", 3, 13.0)
    )
    rows += make_run("a", 2, 14.0, batch=2) + [
        (1, "a", 1, None, None, None, 5.0, None, None, None)
    ]
    rows += (
        make_run("b", 0, None, -0.0)
        + make_run("b", 1, 12.0, 18.0)
        + make_run("other", 0, 1.0)
    )
    rows += [(1, "b", 1, None, None, None, None, 5.0, None, None)]
    releases = [
        (name, name, name[1:] or "n", "1", None, None) for name in ("a", "b", "other")
    ]
    folder = write_tables(tmp_path / "in", deliveries=rows, model_releases=releases)
    publish_versioned_deliveries(spark, folder, tmp_path / "out", every_batch=True)

    diff_df = diff_release_versions(
        harsh_spark, f"{tmp_path}/out,{observed}", tmp_path / "diff"
    )

    assert collect_sorted(diff_df) == [
        (1, "a", 1, "a", 2, 0, 1, 4, 0, True, False, 17 / 4, 17 / 4, -3 / 4, -3 / 4),
        (1, "a", 1, "b", 1, 1, 0, 1, 2, False, False, 14 / 3, 20 / 3, -2, 0),
        (1, "a", 2, "b", 1, 2, 0, 1, 2, False, False, 14 / 3, 20 / 3, -2, 0),
    ]
    differing_runs = read_csv_rows(tmp_path / "diff/reports/differing_runs")
    assert sorted(
        row[5:] for row in differing_runs if row[1:5] == ["a", "1", "b", "1"]
    ) == [
        ["", "1", "1", "1", "1", "changed"],
        [f"{at(MINUTES_PER_DAY)}+00:00", "2", "2", "1", "1", "changed"],
        [f"{at(3 * MINUTES_PER_DAY)}+00:00", "1", "0", "1", "0", "lost"],
    ]
    version_scores = read_csv_rows(tmp_path / "diff/reports/error_by_horizon")
    assert ["1", "a", "2", "30", "5", "4.2", "0.2"] in version_scores and len(
        version_scores
    ) == 5
