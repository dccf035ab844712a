"""Reference implementations of the regression jobs, using ordinary least squares on full design matrices."""

from typing import NamedTuple

import numpy as np

from tests.brute_force.basics import (
    MARKET_CONTROLS,
    complete,
    group_rows,
    select_columns,
)
from tests.brute_force.rates import daily_window_responses
from tests.brute_force.shocks import event_table_build, standardized_shocks
from tests.support import cross_check

Z90 = 1.6448536269514722
ASSETS = (
    "ust3m ust6m ust2y ust5y ust10y ust30y bei5y bei10y bei30y sp500 usdjpy".split()
)
ASSETS += [f"jk_ed{n}" for n in range(2, 9)]


class Fit(NamedTuple):
    """A least-squares fit with HC1 standard errors."""

    x: np.ndarray
    y: np.ndarray
    k: int
    beta: np.ndarray
    se: np.ndarray
    residuals: np.ndarray

    @property
    def n(self):
        return len(self.y)

    @property
    def r2(self):
        return 1 - (self.residuals**2).sum() / ((self.y - self.y.mean()) ** 2).sum()

    def determines(self, *columns):
        return self.n > self.k and all(
            rank(np.delete(self.x, column, axis=1)) < self.k for column in columns
        )

    def estimate(self, column):
        beta, se = self.beta[column], self.se[column]
        return {
            "n": self.n,
            "k": self.k,
            "beta": beta,
            "se": se,
            "lo": beta - Z90 * se,
            "hi": beta + Z90 * se,
        }


def _column_norms(x):
    return np.where(x.any(axis=0), np.linalg.norm(x, axis=0), 1)


def rank(x):
    return int(np.linalg.matrix_rank(x / _column_norms(x), tol=1e-10))


def ols(rows):
    """Regress the first column on an intercept and the rest, dropping rows with nulls. Return None if no rows remain."""
    data = np.array([row for row in rows if None not in row], dtype=float)
    if not len(data):
        return None
    y = data[:, 0]
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    x_pinv = (
        np.linalg.pinv(x / _column_norms(x), rcond=1e-11) / _column_norms(x)[:, None]
    )
    residuals = y - x @ (x_pinv @ y)
    k = rank(x)
    return Fit(
        x,
        y,
        k,
        x_pinv @ y,
        np.sqrt(x_pinv**2 @ residuals**2 * len(y) / max(len(y) - k, 1)),
        residuals,
    )


def clustered_errors(fit, clusters):
    """Return the CR1 cluster-robust standard errors of a full-rank fit."""
    influence = (
        np.linalg.pinv(fit.x / _column_norms(fit.x))
        / _column_norms(fit.x)[:, None]
        * fit.residuals
    )
    totals = np.array(
        [
            influence[:, np.array(clusters) == cluster].sum(axis=1)
            for cluster in set(clusters)
        ]
    )
    return np.sqrt(
        (totals**2).sum(axis=0)
        * len(totals)
        / (len(totals) - 1)
        * (fit.n - 1)
        / (fit.n - fit.k)
    )


def _extract_values(rows, *columns):
    return [[row[name] for name in columns] for row in rows]


def shock_predictability_regression(data_dir):
    rows = []
    for economy, events in group_rows(
        cross_check(data_dir, "last_event_lines"), "economy_id"
    ).items():
        for shock in ("mp1", "ff4", "ed4"):
            fit = ols(_extract_values(events, shock, *MARKET_CONTROLS))
            if fit and fit.n > fit.k == 7 and np.ptp(fit.y) > 0:
                for term, beta, se in zip(
                    ["intercept", *MARKET_CONTROLS], fit.beta, fit.se
                ):
                    estimate = {"n": fit.n, "beta": beta, "se": se, "r2": fit.r2}
                    rows.append(
                        {
                            "economy_id": economy,
                            "shock": shock,
                            "term": term,
                            **estimate,
                        }
                    )
    return rows


def orthogonalized_shocks(data_dir):
    rows = []
    for events in group_rows(event_table_build(data_dir), "economy_id").values():
        fit = ols(_extract_values(events, "bs", *MARKET_CONTROLS))
        n_fit = fit.n if fit else 0
        for event, values in zip(
            events, _extract_values(events, "bs", *MARKET_CONTROLS)
        ):
            predicted = (
                fit.beta @ [1, *values[1:]] if n_fit > 7 and complete(values) else None
            )
            components = {
                "predicted": predicted,
                "residual": None if predicted is None else event["bs"] - predicted,
            }
            rows.append(
                {
                    **select_columns(event, "economy_id", "event_date", "bs"),
                    "n_fit": n_fit,
                    **components,
                }
            )
    return rows


def asset_response_table(data_dir):
    rows = []
    for economy, events in group_rows(
        event_table_build(data_dir), "economy_id"
    ).items():
        for asset in ASSETS:
            fit = ols(_extract_values(events, asset, "mp1", *MARKET_CONTROLS))
            if fit and fit.determines(1):
                rows.append({"economy_id": economy, "asset": asset, **fit.estimate(1)})
    return rows


def daily_rate_projection(data_dir):
    events = group_rows(
        cross_check(data_dir, "last_event_lines"), "economy_id", "event_date"
    )
    group_keys = ["economy_id", "rate", "offset_days"]
    rows = []
    for key, changes in group_rows(
        daily_window_responses(data_dir), *group_keys
    ).items():
        fit = ols(
            [row["rate_change"], events[row["economy_id"], row["event_date"]][0]["mp1"]]
            for row in changes
        )
        if fit and fit.n >= 3 and fit.k == 2:
            rows.append(
                {
                    **dict(zip(group_keys, key)),
                    **select_columns(fit.estimate(1), "n", "beta", "se", "lo", "hi"),
                }
            )
    return rows


def gap_shock_regression(data_dir):
    shocks = group_rows(standardized_shocks(data_dir), "economy_id", "month")
    group_keys = ["economy_id", "series", "shock", "variable", "h"]
    joined_rows = [
        {**shock, "series": month["series"], "variable": variable, "h": h, "gap": gap}
        for month in cross_check(data_dir, "consensus_monthly_build")
        if month["year"] >= 1988
        for shock in shocks[month["economy_id"], month["month"]]
        for variable in ("cpi", "rgdp", "ffr", "un")
        for h, gap in enumerate(month[f"cbi_{variable}"] or [])
    ]
    rows = []
    for key, months in group_rows(joined_rows, *group_keys).items():
        fit = ols(_extract_values(months, "shock_std", "gap"))
        if fit and fit.n >= 10 and fit.k == 2 and np.ptp(fit.y) > 0:
            rows.append(
                {
                    **dict(zip(group_keys, key)),
                    **select_columns(fit.estimate(1), "n", "beta", "se"),
                    "r2": fit.r2,
                }
            )
    return rows


def panel_fixed_effects(data_dir):
    sorted_lines = sorted(
        cross_check(data_dir, "finite_panel_lines"), key=lambda line: line["line_id"]
    )
    latest_lines = [
        lines[-1]
        for key, lines in group_rows(sorted_lines, "economy_id", "idn", "month").items()
        if complete(key)
    ]
    complete_lines = [
        line
        for line in latest_lines
        if complete([line["df_4"], line["dp_4"], line["dg_4"]])
    ]
    rows = []
    for economy, lines in group_rows(complete_lines, "economy_id").items():
        fixed_effects = [
            (name, value)
            for name in ("idn", "month")
            for value in group_rows(lines, name)
        ]
        fit = ols(
            [
                line["df_4"],
                line["dp_4"],
                line["dg_4"],
                *(line[column] == level for column, level in fixed_effects),
            ]
            for line in lines
        )
        is_identified = rank(np.delete(fit.x, [1, 2], axis=1)) == fit.k - 2
        rows.append(
            {
                "economy_id": economy,
                "n": len(lines),
                "forecasters": len(group_rows(lines, "idn")),
                "months": len(group_rows(lines, "month")),
                "beta_cpi": fit.beta[1] if is_identified else None,
                "beta_rgdp": fit.beta[2] if is_identified else None,
            }
        )
    return rows
