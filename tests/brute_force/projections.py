"""Reference local projections, fitted one regression at a time. Time series are dicts keyed by month number."""

import math
import statistics
from collections import defaultdict
from functools import cache
from itertools import product

from macroloom.catalog import MACRO_CONTROLS, STAFF_CONTROLS
from tests.brute_force.basics import (
    MARKET_CONTROLS,
    complete,
    group_rows,
    month_no,
    select_columns,
)
from tests.brute_force.regressions import Z90, asset_response_table, ols
from tests.brute_force.shocks import event_table_build
from tests.support import cross_check

SPOT_HORIZONS = (0, 24)


@cache
def by_month(data_dir, name):
    """Index a monthly result as ``{economy: {month number: row}}``, in chronological order."""
    rows_by_economy = defaultdict(dict)
    for row in sorted(cross_check(data_dir, name), key=lambda row: row["month"]):
        rows_by_economy[row["economy_id"]][month_no(row["month"])] = row
    return rows_by_economy


def _levels(lines):
    raw_levels = {
        name: {t: row[name] for t, row in lines.items()}
        for name in ("unrate", "ffr", "ebp")
    }
    log_levels = {
        name: {
            t: 100 * math.log(row[column])
            for t, row in lines.items()
            if (row[column] or 0) > 0
        }
        for name, column in {"cpi": "cpiaucsl", "pce": "pcepi", "ip": "indpro"}.items()
    }
    return {**raw_levels, **log_levels}


def _change(level, start, end):
    return (
        level[end] - level[start]
        if complete([level.get(start), level.get(end)])
        else None
    )


def fit_outcomes(data_dir, economy, design, in_levels=False, horizons=range(25)):
    """Yield a key and OLS fit per outcome and horizon, using ``design`` (month -> regressors) plus 12 outcome lags."""
    for outcome, level in _levels(
        by_month(data_dir, "last_macro_lines").get(economy, {})
    ).items():
        lags = {
            t: [
                level.get(t - k) if in_levels else _change(level, t - k - 1, t - k)
                for k in range(1, 13)
            ]
            for t in design
        }
        for h in horizons:
            leads = {
                t: level.get(t + h) if in_levels else _change(level, t - 1, t + h)
                for t in design
            }
            fit = ols([leads[t], *design[t], *lags[t]] for t in design)
            if fit:
                yield {"economy_id": economy, "outcome": outcome, "h": h}, fit


def identified_estimates(fits, **labels):
    return [
        {**key, **labels, **fit.estimate(1)} for key, fit in fits if fit.determines(1)
    ]


def _all_estimates(fits):
    null_estimate = dict.fromkeys(["k", "beta", "se", "lo", "hi"])
    return [
        {
            **key,
            **(fit.estimate(1) if fit.determines(1) else {"n": fit.n, **null_estimate}),
        }
        for key, fit in fits
    ]


def lagged_values(series, t):
    """Return the eight latest non-null values before month ``t``, newest first and padded with None."""
    values = [
        value
        for month, value in sorted(series.items(), reverse=True)
        if month < t and value is not None
    ]
    return (values + [None] * 8)[:8]


def _included_months(months):
    return [t for t, month in months.items() if month["excluded_by"] is None]


def _shock_design(months, sample_months, impute_zeros=False):
    if impute_zeros:
        return {
            t: [months.get(t - k, {}).get("shock_or_zero") for k in range(9)]
            for t in sample_months
        }
    shocks = {t: month["shock"] for t, month in months.items()}
    return {t: [shocks[t], *lagged_values(shocks, t)] for t in sample_months}


def _load_samples(data_dir):
    return by_month(data_dir, "estimation_sample").items()


def _load_main_events(data_dir, economy, months, *required_columns):
    events = group_rows(event_table_build(data_dir), "economy_id")[economy]
    valid_events = (
        event
        for event in events
        if event["main"] == 1 and complete(event[name] for name in required_columns)
    )
    return {
        month_no(event["month"]): event
        for event in valid_events
        if month_no(event["month"]) in months
    }


def local_projection_irf(data_dir, in_levels=False):
    return [
        row
        for economy, months in _load_samples(data_dir)
        for row in identified_estimates(
            fit_outcomes(
                data_dir,
                economy,
                _shock_design(months, _included_months(months)),
                in_levels,
            )
        )
    ]


def level_projection_irf(data_dir):
    return local_projection_irf(data_dir, in_levels=True)


def macro_control_projection(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        macro_rows = by_month(data_dir, "last_macro_lines")[economy]
        design = _shock_design(months, _included_months(months), impute_zeros=True)
        for t, regressors in design.items():
            regressors += [
                macro_rows.get(t - k, {}).get(name)
                for k in range(1, 13)
                for name in MACRO_CONTROLS
            ]
        rows += _all_estimates(fit_outcomes(data_dir, economy, design))
    return rows


def staff_control_projection(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        design = _shock_design(months, _included_months(months))
        for t, regressors in design.items():
            regressors += [
                by_month(data_dir, "monthly_macro_build")[economy][t][name]
                for name in STAFF_CONTROLS
            ]
        rows += _all_estimates(fit_outcomes(data_dir, economy, design))
    return rows


def shock_series_projections(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        for shock in ("mp1", "ff4", "ed4", "mps", "bs", "ns", "brw", "ff2", "dtffr"):
            column = "jk_ff2" if shock == "ff2" else shock
            if shock == "dtffr":
                source_rows = by_month(data_dir, "macro_outcomes_build")[economy]
            else:
                source_rows = _load_main_events(data_dir, economy, months, column)
            values = {t: row[column] for t, row in source_rows.items()}
            design = {
                t: [
                    values[t],
                    *lagged_values(values, t),
                    *(
                        source_rows[t][name]
                        for name in (MARKET_CONTROLS if shock == "bs" else [])
                    ),
                ]
                for t in _included_months(months)
                if t in values
            }
            rows += identified_estimates(
                fit_outcomes(data_dir, economy, design), shock=shock
            )
    return rows


def two_factor_projection(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        events = _load_main_events(data_dir, economy, months, "gss_pc1", "gss_pc2")
        pc1, pc2 = (
            {t: event[name] for t, event in events.items()}
            for name in ("gss_pc1", "gss_pc2")
        )
        design = {
            t: [pc1[t], pc2[t], *lagged_values(pc1, t), *lagged_values(pc2, t)]
            for t in _included_months(months)
            if t in events
        }
        for key, fit in fit_outcomes(data_dir, economy, design):
            if fit.determines(1, 2):
                rows += [
                    {**key, "factor": f"gss_pc{column}", **fit.estimate(column)}
                    for column in (1, 2)
                ]
    return rows


def whitened_projection(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        events = _load_main_events(data_dir, economy, months, "mp1")
        observations = {
            t: [events[t][name] for name in ["mp1", *MARKET_CONTROLS]]
            for t in _included_months(months)
            if t in events
        }
        complete_cases = {
            t: values for t, values in observations.items() if complete(values)
        }
        if complete_cases:
            innovations = dict(
                zip(complete_cases, ols(complete_cases.values()).residuals)
            )
            rows += identified_estimates(
                fit_outcomes(
                    data_dir,
                    economy,
                    {
                        t: [*complete_cases[t], *lagged_values(innovations, t)]
                        for t in complete_cases
                    },
                )
            )
    return rows


def projection_sample_sweep(data_dir):
    rows = []
    for economy, months in _load_samples(data_dir):
        macro_rows = by_month(data_dir, "last_macro_lines")[economy]
        for include_zlb, include_covid, scheduled_only, impute_zeros in product(
            [False, True], repeat=4
        ):
            sample_months = [
                t
                for t, month in months.items()
                if month["excluded_by"] != "years"
                and (include_covid or month["excluded_by"] != "covid")
                and (include_zlb or macro_rows[t]["zlb"] != 1)
                and not (scheduled_only and month["unscheduled"])
            ]
            fits = fit_outcomes(
                data_dir, economy, _shock_design(months, sample_months, impute_zeros)
            )
            rows += identified_estimates(
                fits,
                include_zlb=include_zlb,
                include_covid=include_covid,
                exclude_unscheduled=scheduled_only,
                impute_zeros=impute_zeros,
            )
    return [
        {name: value for name, value in row.items() if name not in ("lo", "hi")}
        for row in rows
    ]


def scaled_impulse_responses(data_dir):
    asset_responses = group_rows(asset_response_table(data_dir), "economy_id", "asset")
    rows = []
    for economy, months in _load_samples(data_dir):
        fits = list(
            fit_outcomes(
                data_dir, economy, _shock_design(months, _included_months(months))
            )
        )
        scale_factors = {
            "ust2y_10bp": 0.1 / row["beta"]
            for row in asset_responses[economy, "ust2y"]
            if row["beta"]
        }
        for key, fit in fits:
            if (key["outcome"], key["h"]) == ("ffr", 0) and fit.determines(1):
                shock_residuals = ols(fit.x[:, 1:].tolist()).residuals
                scale_factors["shock_rmse"] = math.sqrt(
                    (shock_residuals**2).sum() / (fit.n - fit.k + 1)
                )
                scale_factors["shock_sd"] = statistics.stdev(fit.x[:, 1])
                if fit.beta[1]:
                    scale_factors["ffr_50bp"] = 0.5 / fit.beta[1]
        for row, (mode, factor) in product(
            identified_estimates(fits), scale_factors.items()
        ):
            beta = row["beta"] * factor
            se = row["se"] * abs(factor)
            scaled = {
                "factor": factor,
                "beta": beta,
                "se": se,
                "lo": beta - Z90 * se,
                "hi": beta + Z90 * se,
            }
            rows.append(
                {
                    **select_columns(row, "economy_id", "outcome", "h"),
                    "scale_mode": mode,
                    **scaled,
                }
            )
    return rows
