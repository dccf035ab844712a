"""Reference vector autoregression (VAR), estimated equation by equation, with a bootstrap that refits every draw."""

from itertools import product
from typing import NamedTuple

import numpy as np

from tests.brute_force.basics import MARKET_CONTROLS, complete
from tests.brute_force.projections import by_month
from tests.brute_force.regressions import rank
from tests.brute_force.studies import SHOCKS, monthly_shocks

VARIABLES = ["var_y2", "var_logcpi", "var_logip", "var_ebp"]
LAGS = range(1, 13)


class Model(NamedTuple):
    """VAR inputs for one economy. The instrument is NaN in months without a shock."""

    economy: int
    terms: list
    x: np.ndarray
    y: np.ndarray
    instrument: np.ndarray

    def fit(self):
        coefficients = np.linalg.lstsq(self.x, self.y, rcond=None)[0]
        return coefficients, self.y - self.x @ coefficients

    def responses(self):
        """Return the impulse responses as an array of shape (horizons, variables)."""
        coefficients, residuals = self.fit()
        observed = ~np.isnan(self.instrument)
        covariances = np.cov(self.instrument[observed], residuals[observed].T)[0, 1:]
        lag_matrices = {
            lag: coefficients[[self.terms.index((name, lag)) for name in VARIABLES]]
            for lag in LAGS
        }
        irf = [covariances / covariances[0]]
        for h in range(1, 25):
            irf.append(
                sum(irf[h - lag] @ lag_matrices[lag] for lag in LAGS if lag <= h)
            )
        return np.array(irf)

    def bootstrap(self, draws):
        """Return wild bootstrap impulse responses as an array of shape (draws, horizons, variables)."""
        residuals = self.fit()[1]
        irfs = []
        for signs in np.random.default_rng(1).choice([-1, 1], (draws, len(self.y))):
            outcomes = self.y - residuals + signs[:, None] * residuals
            irfs.append(
                self._replace(
                    y=outcomes, instrument=signs * self.instrument
                ).responses()
            )
        return np.array(irfs)


def models(
    data_dir,
    include_zlb=True,
    include_covid=False,
    with_controls=True,
    instrument="mp1",
):
    for economy, months in by_month(data_dir, "macro_outcomes_build").items():
        valid_months = {
            t
            for t, month in months.items()
            if "1993-01" <= month["month"] <= "2025-12"
            and (include_covid or not "2020-03" <= month["month"] <= "2021-03")
            and (
                include_zlb
                or by_month(data_dir, "last_macro_lines")[economy][t]["zlb"] != 1
            )
            and complete(month[name] for name in VARIABLES)
        }
        sample_months = [
            t
            for t in sorted(valid_months)
            if all(t - lag in valid_months for lag in LAGS)
        ]
        controls = [
            f"varctl_{name}"
            for name in MARKET_CONTROLS
            if len({months[t][f"varctl_{name}"] or 0 for t in sample_months}) > 1
        ]
        terms = [(name, lag) for name in VARIABLES for lag in LAGS] + [
            (name, 0) for name in controls if with_controls
        ]
        x = np.array(
            [
                [1, *(months[t - lag][name] or 0 for name, lag in terms)]
                for t in sample_months
            ],
            dtype=float,
        )
        if len(sample_months) > len(terms) + 1 and rank(x) == len(terms) + 1:
            y = np.array(
                [[months[t][name] for name in VARIABLES] for t in sample_months]
            )
            shocks_by_month, _ = monthly_shocks(data_dir, economy, instrument)
            shocks = [shocks_by_month.get(t) for t in sample_months]
            yield Model(
                economy, [("intercept", 0), *terms], x, y, np.array(shocks, dtype=float)
            )


def varx_coefficients(data_dir):
    rows = []
    for model in models(data_dir):
        coefficients, residuals = model.fit()
        n, k = model.x.shape
        for equation, betas, equation_residuals in zip(
            VARIABLES, coefficients.T, residuals.T
        ):
            equation_fields = {
                "economy_id": model.economy,
                "equation": equation,
                "n": n,
                "k": k,
            }
            equation_fields["resid_var"] = (
                equation_residuals @ equation_residuals / (n - k)
            )
            for (term, lag), beta in zip(model.terms, betas):
                rows.append(
                    {**equation_fields, "term": term, "lag_months": lag, "beta": beta}
                )
    return rows


def proxy_var_irf(data_dir):
    return _compute_impulse_responses(models(data_dir))


def configured_proxy_var(data_dir):
    rows = []
    for *flags, instrument in product(*[[False, True]] * 3, SHOCKS):
        config = dict(
            zip(["include_zlb", "include_covid", "with_controls"], flags),
            instrument=instrument,
        )
        for model in (
            models(data_dir, **config)
            if config["with_controls"] or instrument != "bs"
            else []
        ):
            if responses := _compute_impulse_responses([model]):
                (n, k), residuals, impact = (
                    model.x.shape,
                    model.fit()[1],
                    model.responses()[0],
                )
                raw_impact = (
                    (impact @ np.linalg.inv(residuals.T @ residuals / (n - k)) @ impact)
                    ** -0.5
                    if n - k >= 4
                    else None
                )
                rows += [
                    {**row, **config, "n": n, "k": k, "raw_impact": raw_impact}
                    for row in responses
                ]
    return rows


def _compute_impulse_responses(var_models):
    rows = []
    for model in var_models:
        observed = ~np.isnan(model.instrument)
        if observed.sum() >= 3 and np.ptp(model.instrument[observed]) > 0:
            r = np.corrcoef(model.instrument[observed], model.fit()[1][observed, 0])[
                0, 1
            ]
            first_stage_stats = {
                "n_instrument": observed.sum(),
                "first_stage_f": (observed.sum() - 2) * r * r / (1 - r * r),
            }
            for (h, index), response in np.ndenumerate(model.responses()):
                key = {
                    "economy_id": model.economy,
                    "variable": VARIABLES[index],
                    "h": h,
                }
                rows.append({**key, "response": response, **first_stage_stats})
    return rows
