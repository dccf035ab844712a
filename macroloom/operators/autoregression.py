"""Vector autoregressions (VARs) with exogenous controls and proxy SVAR identification (Mertens and Ravn 2013)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.nested import double_array
from macroloom.functions.series import calendar_lags
from macroloom.functions.sql import alias_expressions
from macroloom.operators.least_squares import column_norms, orthonormal_basis
from macroloom.operators.matrices import ColumnArrays, map_series
from macroloom.operators.partitioning import partition_for_compute

MIN_INSTRUMENT_PERIODS = 3

_RESPONSE_SCHEMA = (
    "status string, instrument string, variable string, h int, n bigint, k int, n_instrument bigint, "
    "response double, first_stage_f double, raw_impact double, lo double, hi double"
)
_NULL_RESPONSE = dict.fromkeys(
    field.split()[0] for field in _RESPONSE_SCHEMA.split(", ")
)


@dataclass(frozen=True)
class Autoregression:
    """A VAR specification that regresses ``variables`` on an intercept, their calendar lags and current ``controls``.

    A period is usable if it satisfies the ``usable`` predicate and has no missing variables. It enters the fit only if
    the preceding ``lags`` periods are also usable, so lags never span a gap. Null controls are treated as 0, and
    constant controls are dropped.
    """

    variables: Sequence[str]
    controls: Sequence[str]
    lags: int
    usable: str = "true"

    @property
    def terms(self) -> list[tuple[str, int]]:
        """The name and lag of each regressor."""
        lagged = [
            (name, lag) for lag in range(1, self.lags + 1) for name in self.variables
        ]
        return [("intercept", 0), *lagged, *((name, 0) for name in self.controls)]

    def design(
        self, df: DataFrame, by: Sequence[str], period: str, **extra_cols: str
    ) -> DataFrame:
        """Return one row per series and period with the current variables, their lags and the controls."""
        outcomes = [f"if({self.usable}, {name}, NULL)" for name in self.variables]
        columns = {
            "outcomes": double_array(outcomes),
            "lagged": calendar_lags(outcomes, self.lags, by, period),
            "controls": double_array(f"coalesce({name}, 0D)" for name in self.controls),
        }
        return partition_for_compute(df, by).selectExpr(
            *by, period, *alias_expressions({**columns, **extra_cols})
        )


def fit_autoregression(
    df: DataFrame, by: Sequence[str], period: str, model: Autoregression
) -> DataFrame:
    """Fit the VAR and return one row per series. ``df`` must have one row per series and period.

    ``status`` is 'fitted', 'too_few_periods' or 'dependent_regressors'. ``coefficients`` holds one array per equation
    in the order of ``model.terms``, with nulls for dropped controls. ``residual_variances`` use ``n - k`` degrees of
    freedom.
    """
    num_variables = len(model.variables)

    def fit_series(series: ColumnArrays) -> Iterator[ColumnArrays]:
        fit = _SeriesFit(series)
        coefficients = np.full((num_variables, len(fit.included)), np.nan)
        variances = np.full(num_variables, np.nan)
        n, k = fit.regressors.shape
        if fit.status == "fitted":
            coefficients[:, fit.included] = fit.coefficients.T
            variances = (fit.residuals**2).sum(axis=0) / (n - k)
        row = {
            "status": fit.status,
            "n": n,
            "k": k,
            "coefficients": coefficients,
            "residual_variances": variances,
        }
        yield {name: np.array([value]) for name, value in row.items()}

    schema = "status string, n bigint, k int, coefficients array<array<double>>, residual_variances array<double>"
    return map_series(model.design(df, by, period), by, period, fit_series, schema)


def estimate_proxy_responses(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    model: Autoregression,
    instruments: Mapping[str, str],
    horizon: int,
    num_draws: int = 0,
    confidence: float = 0.95,
    keep_unfitted: bool = False,
) -> DataFrame:
    """Estimate impulse responses to the shock identified by each of the ``instruments``.

    Returns one row per series, ``instrument``, ``variable`` and ``h``, omitting series that can't be fitted or
    identified. Responses are normalized to a unit impact on the first variable, and ``raw_impact`` is that variable's
    response to a one-standard-deviation shock.

    If ``num_draws`` is positive, ``lo`` and ``hi`` are fixed-design wild bootstrap confidence bands (Gonçalves and
    Kilian 2004). The random signs are seeded by the series key, so results are deterministic across reruns and task
    retries. With ``keep_unfitted``, a series that can't be fitted produces one row with only ``status``, ``n`` and
    ``k`` populated.
    """
    instrument_names = list(instruments)
    variables = list(model.variables)
    lags = model.lags

    def estimate_series(series: ColumnArrays) -> Iterator[ColumnArrays]:
        fit = _SeriesFit(series)
        if fit.status != "fitted":
            if keep_unfitted:
                row = {
                    **_NULL_RESPONSE,
                    "status": fit.status,
                    **dict(zip("nk", fit.regressors.shape)),
                }
                yield {column: np.array([value]) for column, value in row.items()}
            return
        # The first row of signs is all ones, so it gives the point estimate.
        signs = np.random.default_rng(series["seed"][0]).choice(
            [-1.0, 1.0], (num_draws + 1, fit.rows.sum())
        )
        signs[0] = 1.0
        labels = {
            "variable": np.tile(variables, horizon + 1),
            "h": np.repeat(np.arange(horizon + 1), len(variables)),
        }
        for name, proxy in zip(instrument_names, series["instruments"][fit.rows].T):
            if estimates := fit.identify(proxy, signs, lags, horizon, confidence):
                row = {"status": fit.status, "instrument": name, **labels, **estimates}
                yield {
                    column: np.broadcast_to(values, len(labels["h"]))
                    for column, values in row.items()
                }

    seed = f"shiftrightunsigned(xxhash64({', '.join(by) or 0}), 1)"
    design_df = model.design(
        df, by, period, instruments=double_array(instruments.values()), seed=seed
    )
    return map_series(design_df, by, period, estimate_series, _RESPONSE_SCHEMA)


class _SeriesFit:
    """The least-squares fit of one series. Estimates are only available if ``status`` is 'fitted'."""

    def __init__(self, series: ColumnArrays):
        self.rows = np.isfinite(series["outcomes"]).all(axis=1) & np.isfinite(
            series["lagged"]
        ).all(axis=1)
        outcomes, lagged, controls = (
            series[name][self.rows] for name in ("outcomes", "lagged", "controls")
        )
        self.included = np.concatenate(
            [np.ones(1 + lagged.shape[1], bool), (controls != controls[:1]).any(axis=0)]
        )
        self.regressors = np.column_stack([np.ones(len(outcomes)), lagged, controls])[
            :, self.included
        ]
        n, k = self.regressors.shape
        if n <= k:
            self.status = "too_few_periods"
        elif orthonormal_basis(self.regressors).shape[1] < k:
            self.status = "dependent_regressors"
        else:
            self.status = "fitted"
            norms = column_norms(self.regressors)
            self.estimator = np.linalg.pinv(self.regressors / norms) / norms[:, None]
            self.coefficients = self.estimator @ outcomes
            self.residuals = outcomes - self.regressors @ self.coefficients

    def identify(
        self,
        proxy: np.ndarray,
        signs: np.ndarray,
        lags: int,
        horizon: int,
        confidence: float,
    ) -> dict:
        """Return impulse responses, confidence bands and instrument strength, or an empty dict if not identified."""
        observed = np.isfinite(proxy)
        if observed.sum() < MIN_INSTRUMENT_PERIODS or np.ptp(proxy[observed]) == 0:
            return {}
        coefficients, covariances = self.with_flipped_residuals(signs, proxy)
        identified = covariances[:, 0] != 0
        if not identified[0]:
            return {}
        impacts = covariances[identified] / covariances[identified, :1]
        irfs = _compute_impulse_responses(
            coefficients[identified, 1 : 1 + lags * impacts.shape[1]], impacts, horizon
        )
        quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
        lo, hi = (
            np.quantile(irfs[1:], quantiles, axis=0)
            if len(irfs) > 1
            else (np.nan, np.nan)
        )
        r_squared = np.corrcoef(self.residuals[observed, 0], proxy[observed])[0, 1] ** 2
        return {
            **dict(zip("nk", self.regressors.shape)),
            "n_instrument": observed.sum(),
            "response": irfs[0],
            "first_stage_f": (
                (observed.sum() - 2) * r_squared / (1 - r_squared)
                if r_squared < 1
                else np.nan
            ),
            "raw_impact": self.unit_shock(impacts[0]),
            "lo": lo,
            "hi": hi,
        }

    def unit_shock(self, impact: np.ndarray) -> float:
        """Return the factor that scales ``impact`` to a one-standard-deviation shock.

        Returns NaN if the residual covariance matrix is singular.
        """
        n, k = self.regressors.shape
        if min(n - k, orthonormal_basis(self.residuals).shape[1]) < len(impact):
            return np.nan
        return (
            impact
            @ np.linalg.solve(self.residuals.T @ self.residuals / (n - k), impact)
        ) ** -0.5

    def with_flipped_residuals(
        self, signs: np.ndarray, proxy: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the refitted coefficients and residual-instrument cross-products for each bootstrap draw of ``signs``.

        The design matrix is fixed, so each refit is linear in the signs and needs no new factorization.
        """
        coef_deltas = np.stack(
            [(signs * residual) @ self.estimator.T for residual in self.residuals.T],
            axis=2,
        )
        flipped_proxy = signs * proxy
        centered_proxy = np.nan_to_num(
            flipped_proxy - np.nanmean(flipped_proxy, axis=1, keepdims=True)
        )
        refit_correction = np.einsum(
            "dk,dkv->dv", centered_proxy @ self.regressors, coef_deltas
        )
        return (
            self.coefficients + coef_deltas,
            (centered_proxy * signs) @ self.residuals - refit_correction,
        )


def _compute_impulse_responses(
    lag_coefficients: np.ndarray, impacts: np.ndarray, horizon: int
) -> np.ndarray:
    """Propagate each model's impact through its lags. Returns one row per model, ordered by horizon, then variable."""
    history = np.zeros(lag_coefficients.shape[:2])
    responses = [impacts]
    for _ in range(horizon):
        history = np.hstack([responses[-1], history])[:, : history.shape[1]]
        responses.append(np.einsum("dl,dlv->dv", history, lag_coefficients))
    return np.hstack(responses)
