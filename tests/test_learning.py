"""Tests for estimates and fitted models against brute-force results or held-out data."""

from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from sunledger.learning.bootstrap import mae_interval
from sunledger.learning.clustering import cluster_profiles
from sunledger.learning.ensemble import solve_ensemble_weights
from sunledger.learning.quantile_lines import (
    fit_weighted_line,
    fit_quantile_regressions,
)
from sunledger.plans import cubes, evaluating, fitting
from sunledger.sql_statements import with_subqueries
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    at,
    read_csv_rows,
    make_df,
    reading_row,
    collect_sorted,
    run_sql,
    sample_data_dir,
    write_tables,
)

FAST_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir()
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def query(input_dir, statement):
    return run_sql(input_dir, with_subqueries(statement)).to_pandas()


def min_blend_mse(errors):
    """Return the minimum ensemble MSE by checking the unconstrained optimum of every model subset."""
    min_mse = np.inf
    for size in range(1, errors.shape[1] + 1):
        for first, *others in combinations(range(errors.shape[1]), size):
            error_diffs = errors[:, others] - errors[:, [first]]
            weights = np.linalg.lstsq(error_diffs, -errors[:, first])[0]
            if weights.min(initial=0) >= 0 and weights.sum() <= 1:
                min_mse = min(
                    min_mse, np.mean((errors[:, first] + error_diffs @ weights) ** 2)
                )
    return min_mse


def mean_pinball_loss(x, y, quantile, intercept, slope):
    residuals = y - intercept - slope * x
    return np.mean(np.maximum(quantile * residuals, (quantile - 1) * residuals))


def min_pinball_loss(x, y, quantile):
    """Find the minimum loss by brute force: some optimal line is flat or passes through two points."""
    slopes = {0.0} | {
        (y[i] - y[j]) / (x[i] - x[j])
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    }
    return min(min_loss_at_slope(x, y, quantile, slope) for slope in slopes)


def min_loss_at_slope(x, y, quantile, slope):
    return mean_pinball_loss(
        x,
        y,
        quantile,
        np.quantile(y - slope * x, quantile, method="inverted_cdf"),
        slope,
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT gsp_id, count(*), count(DISTINCT (backtest_id, model, init_time_utc)),
                  count(DISTINCT target_datetime_utc),
                  count(DISTINCT (backtest_id, model, init_time_utc, target_datetime_utc,
                                  output_label))
           FROM run_cells GROUP BY gsp_id ORDER BY gsp_id""",
    )
    estimates = collect_sorted(cubes.approx_cube_coverage(spark, folder))
    for actual, expected in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_error_quantiles_are_within_half_a_percent_in_rank(spark, folder):
    cases = query(
        folder, "-- uses: regional_cases\nFROM regional_cases WHERE observed > 0"
    )
    groups = cases["error"].abs().groupby([cases["model"], cases["gsp_id"]])
    estimates = evaluating.approx_error_quantiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for model, region, n, *quantile_estimates in estimates:
        abs_errors = groups.get_group((model, region))
        assert n == len(abs_errors)
        for quantile, estimate in zip([0.5, 0.9, 0.99], quantile_estimates):
            assert (abs_errors < estimate).mean() <= quantile + 0.005
            assert (abs_errors <= estimate).mean() >= quantile - 0.005


def test_bootstrap_matches_exact_resampling_distribution(spark):
    daily_stats_by_model = {
        "one": [(3, 0.7)],
        "six": [(10, 1.0), (3, 9.0), (40, 2.0), (7, 0.0), (1, 30.0), (12, 4.0)],
    }
    rows = [
        (model, date(2022, 1, 1) + timedelta(offset), *stats)
        for model, daily_stats in daily_stats_by_model.items()
        for offset, stats in enumerate(daily_stats)
    ]
    daily_df = make_df(
        spark, "model string, target_date date, n long, mae double", rows
    )

    one_day, six_days = intervals = collect_sorted(mae_interval(daily_df, ["model"]))

    assert one_day[1:] == pytest.approx((1, 0.7, 0.7, 0.7))
    resamples = np.array(list(product(daily_stats_by_model["six"], repeat=6)))
    exact_maes = np.average(resamples[..., 1], weights=resamples[..., 0], axis=1)
    lower_min, lower_max, upper_min, upper_max = np.quantile(
        exact_maes, [0.005, 0.05, 0.95, 0.995]
    )
    assert six_days[1:3] == pytest.approx((6, 195 / 73))
    assert (
        lower_min <= six_days[3] <= lower_max and upper_min <= six_days[4] <= upper_max
    )
    assert collect_sorted(mae_interval(daily_df.repartition(5), ["model"])) == intervals


@FAST_SETTINGS
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 6), st.integers(1, 5)),
        elements=st.integers(-4, 4),
    )
)
def test_ensemble_weights_are_optimal_even_for_degenerate_errors(errors):
    weights = solve_ensemble_weights(errors.T @ errors / len(errors))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.mean((errors @ weights) ** 2) == pytest.approx(
        min_blend_mse(errors), abs=1e-9
    )


def test_ensemble_weights_are_optimal_on_complete_cases(spark, folder):
    cases = query(folder, "-- uses: case_errors\nFROM case_errors")
    models = query(folder, "FROM deliveries").groupby("backtest_id")["model"].unique()
    fits = fitting.fit_ensemble_weights(spark, folder).toPandas()
    for backtest_id, group in cases.groupby("backtest_id"):
        errors = group.pivot(
            index=["created", "end_datetime_utc"], columns="model", values="miss"
        )
        errors = errors.reindex(columns=sorted(models[backtest_id])).dropna().to_numpy()
        fit = fits[fits["backtest_id"] == backtest_id].sort_values("model")
        assert list(fit["n"]) == [len(errors)] * (errors.shape[1] if len(errors) else 0)
        if len(errors):
            min_rmse = np.sqrt(min_blend_mse(errors))
            assert list(fit["model_rmse"]) == pytest.approx(
                np.sqrt((errors**2).mean(axis=0))
            )
            assert np.sqrt(np.mean((errors @ fit["weight"]) ** 2)) == pytest.approx(
                min_rmse
            )
            assert fit["ensemble_rmse"].to_numpy() == pytest.approx(min_rmse)


@FAST_SETTINGS
@given(
    arrays(float, st.tuples(st.just(2), st.integers(1, 8)), elements=st.integers(0, 5))
)
def test_fit_weighted_line_is_optimal_even_for_tied_points(points):
    x, y = points
    coefficients = fit_weighted_line(x, y, np.ones(len(x)), 0.1)
    assert mean_pinball_loss(x, y, 0.1, *coefficients) == pytest.approx(
        min_pinball_loss(x, y, 0.1), abs=1e-9
    )


def test_quantile_regression_loss_is_within_one_percent_of_optimal_on_edge_cases(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(1, 9000, 80)
    datasets = {
        "fanning out": (x, x * rng.lognormal(0, 0.3, 80)),
        "nearly exact": (x, 0.5 * x + 700 + rng.normal(0, 0.001, 80)),
        "wild": (x, x + rng.standard_cauchy(80) * 1000),
        "in one cell": (5000 + x / 1e4, 9000 + rng.normal(size=80) - x / 1e3),
        "one forecast": (np.full(80, 0.1), x),
        "two cases": (x[:2], x[2:4]),
        "one case": (x[:1], x[1:2]),
    }
    rows = [
        (name, *point) for name, dataset in datasets.items() for point in zip(*dataset)
    ]
    fits = fit_quantile_regressions(
        make_df(spark, "model string, x double, y double", rows)
    ).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(product(datasets, [10, 50, 90]))
    for name, pct, n, intercept, slope, loss in fits:
        assert n == len(datasets[name][0])
        assert loss == pytest.approx(
            mean_pinball_loss(*datasets[name], pct / 100, intercept, slope), abs=1e-8
        )
        assert loss <= 1.01 * min_pinball_loss(*datasets[name], pct / 100) + 1e-8


def test_quantile_regression_job_fits_every_model(spark, folder):
    cases = query(
        folder, "-- uses: errors\nFROM errors WHERE generation_mw > 0 AND error NOTNULL"
    )
    fits = fitting.fit_quantile_lines(spark, folder).collect()
    assert len(fits) == 3 * cases["model"].nunique()
    for model, pct, n, intercept, slope, loss in fits:
        x, y = (
            cases.loc[cases["model"] == model, ["generation_mw", "observed"]]
            .to_numpy()
            .T
        )
        assert (n, loss) == pytest.approx(
            (len(x), mean_pinball_loss(x, y, pct / 100, intercept, slope))
        )
        candidate_slopes = slope + np.linspace(-1, 1, 101) ** 3
        assert loss <= 1.01 * min(
            min_loss_at_slope(x, y, pct / 100, candidate)
            for candidate in candidate_slopes
        )


def cluster_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(members.var(axis=0).sum() * len(members) for members in clusters)


@pytest.mark.parametrize("regions", [8, 120, 3000])
def test_clustering_converges_to_near_optimal_inertia(spark, regions):
    rng = np.random.default_rng(5)
    true_labels = np.arange(regions) % 4
    points = rng.random((4, 24))[true_labels] + rng.normal(0, 0.3, (regions, 24))
    profiles_df = make_df(
        spark, "gsp_id long, profile array<double>", list(enumerate(points.tolist()))
    )

    _, labels, distances = np.array(collect_sorted(cluster_profiles(profiles_df))).T

    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1) + 1) == list(labels)
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    candidate_labels = (
        product([0], range(2), range(3), *[range(4)] * 5)
        if regions == 8
        else [true_labels]
    )
    assert cluster_inertia(points, labels) <= 1.01 * min(
        cluster_inertia(points, np.array(candidate)) for candidate in candidate_labels
    )


def test_regions_that_differ_only_in_scale_share_a_cluster(spark, tmp_path):
    profiles = {
        0: (5, 1),
        1: (0, 0),
        2: (None, None),
        3: (0.1, 0.2),
        4: (7, None),
        5: (0.3, 0.6),
    }
    rows = [
        reading_row(at(600 + 60 * hour), value, region)
        for region, profile in profiles.items()
        for hour, value in enumerate(profile)
    ]
    clusters_df = fitting.cluster_region_profiles(
        spark, write_tables(tmp_path, region_readings=rows)
    )
    assert collect_sorted(clusters_df) == [(3, 1, 0), (4, 2, 0), (5, 1, 0)]


def test_regional_correction_reduces_held_out_error_without_leakage(spark, tmp_path):
    held_out_df = fitting.learn_regional_correction(
        spark, sample_data_dir(), tmp_path / "out"
    )

    cases = held_out_df.toPandas()
    expected = query(sample_data_dir(), "-- uses: regional_cases\nFROM regional_cases")
    expected = expected.loc[expected["target"].dt.day % 2 == 0, "error"]
    baseline_errors = (cases["forecast_mw"] - cases["observed_mw"]).abs()
    corrected_errors = (cases["corrected_mw"] - cases["observed_mw"]).abs()
    assert (len(cases), baseline_errors.mean()) == pytest.approx(
        (len(expected), expected.abs().mean())
    )
    assert corrected_errors.mean() < 0.8 * baseline_errors.mean()
    assert cases["corrected_mw"].min() == 0
    assert (cases.loc[cases["forecast_mw"] == 0, "corrected_mw"] == 0).all()
    overall_row = min(read_csv_rows(tmp_path / "out/reports/held_out_error"))
    assert list(map(float, overall_row[2:])) == pytest.approx(
        [baseline_errors.mean(), corrected_errors.mean()]
    )

    readings = pq.read_table(f"{sample_data_dir()}/region_readings.parquet")
    is_even_day = pc.equal(pc.bit_wise_and(pc.day(readings["datetime_gmt"]), 1), 0)
    inflated_mw = pc.multiply(readings["generation_mw"], pc.if_else(is_even_day, 5, 1))
    perturbed_readings = readings.drop_columns("generation_mw").append_column(
        "generation_mw", inflated_mw
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/run_cells.parquet").symlink_to(
        f"{sample_data_dir()}/run_cells.parquet"
    )
    pq.write_table(perturbed_readings, tmp_path / "in/region_readings.parquet")
    rerun_df = fitting.learn_regional_correction(spark, tmp_path / "in")
    assert collect_sorted(rerun_df.drop("observed_mw")) == collect_sorted(
        held_out_df.drop("observed_mw")
    )
