"""Tests for the estimators on simulated effects, degenerate designs and badly scaled data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.functions.series import calendar_lags
from macroloom.operators.components import (
    compute_moments,
    pool_moments,
    fit_principal_components,
)
from macroloom.operators.fixed_effects import fit_two_way_fixed_effects
from macroloom.operators.least_squares import fit_samples
from macroloom.operators.projection import ProjectionSpec, fit_local_projections
from macroloom.operators.regression import with_fitted_values, fit_simple_regressions
from macroloom.plans.estimation.vector_autoregression import (
    UNFITTED_ECONOMIES,
    configured_proxy_var,
    varx_coefficients,
)
from macroloom.sources.outputs import OutputFolder
from tests.brute_force.regressions import ols
from tests.support import make_df, collect_tuples


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(1, 14), st.integers(1, 2), st.integers(0, 5))
def test_batched_fits_match_individual_fits_on_degenerate_designs(
    seed, n_rows, n_regressors, n_controls
):
    rng = np.random.default_rng(seed)
    # Use few distinct values so that redundant and collinear columns are common.
    n_cols = n_regressors + n_controls
    design = rng.integers(0, 2, (n_rows, n_cols)) * 10.0 ** rng.integers(-3, 4, n_cols)
    responses = np.where(
        rng.random((n_rows, 4)) < 0.25, np.nan, rng.normal(size=(n_rows, 4))
    )
    controls = np.column_stack([np.ones(n_rows), design[:, n_regressors:]])
    for batch in fit_samples(
        responses, design[:, :n_regressors], controls, np.ones((n_rows, 1), bool)
    ):
        columns = (
            batch[name]
            for name in ("n", "k", "beta", "se", "response_no", "regressor_no")
        )
        for n, k, beta, se, response, regressor in zip(*columns):
            fit = ols(
                np.column_stack([responses[:, response], design])[
                    ~np.isnan(responses[:, response])
                ].tolist()
            )
            assert n == fit.n
            if fit.determines(*range(1, n_regressors + 1)):
                assert (k, beta, se) == pytest.approx(
                    (fit.k, fit.beta[regressor + 1], fit.se[regressor + 1]), abs=1e-6
                )
            else:
                assert np.isnan([k, beta, se]).all()


def test_local_projections_recover_true_response_for_each_series(spark):
    rng = np.random.default_rng(0)
    rows = []
    for strength in (1, 2, 3):
        shocks = rng.normal(size=600)
        level = np.cumsum(
            np.convolve(shocks, [strength, 0.5])[:600] + rng.normal(0, 0.1, 600)
        )
        rows += [(strength, t, shocks[t], level[t]) for t in range(600) if t != 300]
    series_df = make_df(spark, "strength int, t int, shock double, level double", rows)
    terms = {
        "regressors": "array(shock)",
        "controls": "array(0D)",
        "samples": "array(true)",
    }
    fits = fit_local_projections(
        series_df,
        ["strength"],
        "t",
        {"level": "level"},
        ProjectionSpec(horizon=2),
        **terms
    ).collect()
    assert len(fits) == 9
    for fit in fits:
        assert fit.beta == pytest.approx(
            fit.strength + 0.5 * (fit.h > 0), abs=4 * fit.se
        )
        assert fit.se < 0.1 * fit.strength


def test_rejects_series_with_duplicate_periods(spark):
    series_df = make_df(spark, "key int, t int, y double", [(1, 1, 1.0), (1, 1, 2.0)])
    with pytest.raises(Exception, match="one row per period"):
        with_fitted_values(series_df, ["key"], "t", "y", "array(1D)").collect()


def test_grouping_key_is_optional_for_single_series(spark):
    rows = [
        (1, t, *values)
        for t, values in enumerate(np.random.default_rng(4).normal(size=(60, 2)))
    ]
    series_df = make_df(spark, "key int, t int, x double, y double", rows)

    def estimate_betas(keys):
        spec = ProjectionSpec(horizon=1, outcome_lags=1)
        pairs = {(): {"x": "x", "y": "y"}}
        fits_df = fit_local_projections(
            series_df,
            keys,
            "t",
            {"y": "y"},
            spec,
            "array(x)",
            calendar_lags(["x"], 2, keys, "t"),
        )
        return collect_tuples(fits_df, "beta") + collect_tuples(
            fit_simple_regressions(series_df, keys, [], pairs), "beta"
        )

    assert np.allclose(estimate_betas([]), estimate_betas(["key"]))


def test_pooled_regression_is_numerically_stable_with_large_offsets(spark, either_plan):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200) * x
    edge_case_rows = [(1, None, 1.0), (2, 5.0, 1.0), (2, 5.0, 2.0), (3, None, None)]
    rows = [*((1, a + 1e6, b - 1e6) for a, b in zip(x, y)), *edge_case_rows]
    pairs_df = make_df(spark, "key int, a double, b double", rows)
    fits_df = fit_simple_regressions(pairs_df, ["key"], [], {(): {"x": "a", "y": "b"}})
    expected = ols(zip(y, x))
    varying_x_fit, constant_x_fit = collect_tuples(
        fits_df, "key", "n", "beta", "se", "r2"
    )
    assert varying_x_fit == pytest.approx(
        (1, 200, expected.beta[1], expected.se[1], expected.r2)
    )
    assert constant_x_fit[:4] == (2, 2, None, None)


def test_pooled_moments_match_full_sample_moments(spark):
    data = np.random.default_rng(2).normal(1e5, [1, 2, 0], (60, 3)) @ [
        [1, 0.5, 0],
        [0, 1, 0],
        [0, 0, 1],
    ]
    partitioned_rows = [(1, index % 7, *row) for index, row in enumerate(data)]
    df = make_df(
        spark, "key int, part int, a double, b double, c double", partitioned_rows
    )
    pooled_df = pool_moments(
        compute_moments(df, ["key", "part"], ["a", "b", "c"]),
        ["key"],
        "part",
        "ROWS UNBOUNDED PRECEDING",
    )
    [model] = fit_principal_components(
        pooled_df.where("is_last_part"), ["key"], 3, standardize=True
    ).collect()
    correlation = np.corrcoef(data[:, :2].T)[0, 1]
    assert (model.n, model.sd[2], model.scale[2]) == (60, 0.0, 1.0)
    assert model.center == pytest.approx(data.mean(axis=0))
    assert model.variances == pytest.approx(
        [1 + correlation, 1 - correlation, 0], abs=1e-9
    )


def test_fixed_effects_are_exact_on_disconnected_unbalanced_panel(spark, either_plan):
    rng = np.random.default_rng(3)
    unit_periods = [
        (unit, t)
        for unit in range(40)
        for t in range(12)
        if unit % 2 == t % 2 and rng.random() < 0.7
    ]
    rows = []
    for unit, t in [*unit_periods, (99, 99)]:
        a, b = rng.normal(size=2) + unit - t
        rows += [
            (1, unit, t, a, b, 1.5 * a - 0.5 * b + unit**2 + 100 * t),
            (2, unit, t, a, 0.1 * unit + t, b),
        ]
    panel_df = make_df(
        spark, "key int, unit int, t int, a double, b double, y double", rows
    )
    identified_fit, collinear_fit = collect_tuples(
        fit_two_way_fixed_effects(panel_df, ["key"], "unit", "t", "y", ["a", "b"])
    )
    assert identified_fit[:4] == (1, len(unit_periods) + 1, 41, 13)
    assert identified_fit[4] == pytest.approx([1.5, -0.5])
    assert collinear_fit[4] is None


def test_reports_unfitted_economies(spark, odd_tables, tmp_path):
    varx_coefficients(spark, odd_tables, str(tmp_path))
    report_df = OutputFolder(spark, tmp_path).read(UNFITTED_ECONOMIES)
    assert collect_tuples(report_df, "economy_id", "status") == [
        (2, "too_few_periods"),
        (3, "too_few_periods"),
    ]


def test_proxy_var_sample_options_are_configurable(spark, odd_tables, tmp_path):
    options = {
        "instruments": "ff4",
        "years": (2019, 2020),
        "include_zlb": True,
        "with_controls": False,
    }
    assert configured_proxy_var(spark, odd_tables, str(tmp_path), **options).isEmpty()
    report_df = (
        OutputFolder(spark, tmp_path).read(UNFITTED_ECONOMIES).where("economy_id = 1")
    )
    assert collect_tuples(report_df, "include_covid", "status") == [
        (False, "too_few_periods"),
        (True, "too_few_periods"),
    ]
