"""Tests for the resumable release pipeline."""

import pytest

from sunledger.plans import auditing, release, verifying
from tests.support import (
    at,
    cell,
    read_csv_rows,
    delivered,
    reading_row,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "in",
        run_cells=[
            cell(1, "day_ahead", at(30), 30, 99.0),
            cell(2, "day_ahead", at(150), 30, 16.0),
        ],
        deliveries=[
            delivered("new", at(0), 30, 12.0),
            delivered("new", at(30), 30, 6.0),
            delivered("old", at(0), 30, 50.0),
        ],
        national_readings=[
            reading_row(at(minute), 10.0) for minute in range(0, 300, 30)
        ],
        model_releases=[
            ("old", "9c", "m", "1", None, None),
            ("new", "10", "m", "2", None, None),
        ],
    )


def test_failed_release_resumes_and_extends_latest_delivery(
    spark, folder, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(release, "_score", fail)
        release.release_backtest(spark, folder, output_dir, max_gap_mins=30)
    assert not (output_dir / "published").exists()

    monkeypatch.setattr(release, "national_delivery", fail)
    (summary,) = release.release_backtest(
        spark, folder, output_dir, max_gap_mins=30
    ).collect()

    assert (summary.model, summary.model_choice) == ("new", "newest delivered")
    assert (summary.status, summary.left_out_rows) == ("published in part", 1)
    assert summary.published_name.startswith("forecast_v=10__")
    assert (summary.earlier_rows, summary.added_rows, summary.row_count) == (2, 1, 3)
    assert (summary.gaps, summary.missing_runs) == (1, 3)
    assert (summary.n, summary.mae) == (3, 4.0)
    assert [row[-1] for row in read_csv_rows(output_dir / "published")[1:]] == [
        "12.0",
        "6.0",
        "16.0",
    ]
    assert read_csv_rows(output_dir / "3_extend/reports")[1:] == [
        ["1", "new", f"{at(30)}+00:00"]
    ]
    with pytest.raises(ValueError, match="was begun with"):
        release.release_backtest(spark, folder, output_dir)
    with pytest.raises(ValueError, match="was begun with"):
        release.release_backtest(
            spark, folder, output_dir, max_gap_mins=30, refuse_overlap=True
        )


def test_release_rejects_unknown_model(spark, folder):
    with pytest.raises(ValueError, match="does not list other"):
        release.release_backtest(spark, folder, model="other")


def test_release_fails_on_overlap_when_refuse_overlap_is_set(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        release.release_backtest(spark, folder, tmp_path / "out", refuse_overlap=True)
    assert not (tmp_path / "out/published").exists()


def test_incremental_release_extends_previous_release_and_is_scored(spark, tmp_path):
    shared_dir = write_tables(
        tmp_path / "shared",
        national_readings=[
            reading_row(at(minute), 10.0) for minute in (0, 30, 1440, 1470)
        ],
        model_releases=[("new", "10", "m", "2", None, None)],
    )
    first_runs_dir = write_tables(
        tmp_path / "runs1", run_cells=[cell(1, "day_ahead", at(), 30, 11.0)]
    )
    second_runs_dir = write_tables(
        tmp_path / "runs2", run_cells=[cell(2, "day_ahead", at(1440), 30, 15.0)]
    )

    def run_release(output_name, *input_dirs):
        summary_df = release.release_backtest(
            spark,
            ",".join(map(str, [shared_dir, *input_dirs])),
            tmp_path / output_name,
            model="new",
        )
        return collect_sorted(
            summary_df, "status", "earlier_rows", "added_rows", "row_count"
        )

    assert run_release("one", first_runs_dir) == [("published", 0, 1, 1)]
    assert run_release("two", second_runs_dir, tmp_path / "one") == [
        ("published", 1, 1, 2)
    ]
    assert run_release("three", second_runs_dir, tmp_path / "two") == [
        ("nothing new", 2, 0, None)
    ]
    assert read_csv_rows(tmp_path / "three/published") == []

    yearly_counts_df = auditing.rows_per_year(spark, tmp_path / "two/published")
    assert collect_sorted(yearly_counts_df) == [(1, "new", 2022, 2)]
    scores_df = verifying.compare_published_releases(
        spark, f"{shared_dir},{tmp_path}/one,{tmp_path}/two"
    )
    assert collect_sorted(scores_df, "end_date", "inits", "mae_0_8") == [
        (at(1440).date(), 2, 3)
    ]
