"""Reference regressions of shocks on forecast gaps, fitted separately for each series, shock and aggregation."""

import statistics
from collections import defaultdict
from functools import cache

import numpy as np

from tests.brute_force.basics import (
    complete,
    finite_or_none,
    group_rows,
    month_no,
    select_columns,
)
from tests.brute_force.projections import SPOT_HORIZONS, lagged_values, fit_outcomes
from tests.brute_force.regressions import ols
from tests.brute_force.shocks import event_shocks_build, standardized_shocks
from tests.support import cross_check, table_rows

VARIABLES = ["cpi", "rgdp", "ffr", "un"]
FULLY_CHECKED_FILTER = "series = 'bcff' AND aggregation IN ('main', 'none')"


@cache
def _load_shocks(data_dir):
    """Return the non-null shock values as ``{(economy, shock, aggregation): {month: value}}``."""
    series = defaultdict(dict)
    for row in standardized_shocks(data_dir):
        series[row["economy_id"], row["shock"], "main"][month_no(row["month"])] = row[
            "shock_value"
        ]
    sorted_events = sorted(
        event_shocks_build(data_dir),
        key=lambda event: (event["event_date"], event["line_id"]),
    )
    for (economy, month), events in group_rows(
        sorted_events, "economy_id", "month"
    ).items():
        for shock in ("mp1", "ff4", "ed4", "mps"):
            if daily_values := list(
                {
                    event["event_date"]: event[shock]
                    for event in events
                    if event[shock] is not None
                }.values()
            ):
                for mode, value in {
                    "first": daily_values[0],
                    "last": daily_values[-1],
                    "sum": sum(daily_values),
                }.items():
                    series[economy, shock, f"month-{mode}"][month_no(month)] = value
    for observation in table_rows(data_dir, "side_series"):
        if observation["series"] in ("gss_pc1", "gss_pc2") and observation["obs_date"]:
            monthly_values, value = series[
                observation["economy_id"], observation["series"], "none"
            ], finite_or_none(observation["obs_value"])
            monthly_values.setdefault(
                month_no(observation["obs_date"]), value and round(value, 5)
            )
    return {
        key: {t: value for t, value in values.items() if value is not None}
        for key, values in series.items()
    }


def _standardize(values):
    std_dev = (
        statistics.stdev(values.values()) if len(set(values.values())) > 1 else None
    )
    return {t: value / std_dev for t, value in values.items()} if std_dev else {}


def _load_studies(data_dir):
    """Yield each study's key, shock values by month and consensus rows by month."""
    rows = [
        row
        for row in cross_check(data_dir, "consensus_monthly_build")
        if row["year"] >= 1988
    ]
    for (economy, series), months in group_rows(rows, "economy_id", "series").items():
        for (shock_economy, shock, aggregation), shocks in _load_shocks(
            data_dir
        ).items():
            if shock_economy == economy:
                key = {
                    "economy_id": economy,
                    "series": series,
                    "shock": shock,
                    "aggregation": aggregation,
                }
                yield key, shocks, {month_no(month["month"]): month for month in months}


def gap_shock_split(data_dir):
    rows = []
    for key, shocks, months in _load_studies(data_dir):
        shocks = shocks if key["aggregation"] == "none" else _standardize(shocks)
        for exclude_zlb in (False, True):
            candidates = {
                t: month
                for t, month in months.items()
                if month["nzlb"] or not exclude_zlb
            }
            gaps_by_month = {
                t: [x for v in VARIABLES for x in m[f"cbi_{v}"] or [None] * 5]
                for t, m in candidates.items()
            }
            populated_indices = [
                i
                for i in range(20)
                if any(gaps[i] is not None for gaps in gaps_by_month.values())
            ]
            observations = {
                t: [shocks.get(t), *(gaps[i] for i in populated_indices)]
                for t, gaps in gaps_by_month.items()
            }
            sample_months = [t for t in observations if complete(observations[t])]
            if (fit := ols(observations[t] for t in sample_months)) and fit.n > fit.k:
                for t, residual in zip(sample_months, fit.residuals):
                    metadata = {
                        "exclude_zlb": exclude_zlb,
                        "month": months[t]["month"],
                        "n": fit.n,
                        "k": fit.k,
                    }
                    decomposition = {
                        "shock_value": shocks[t],
                        "explained": shocks[t] - residual,
                        "residual": residual,
                    }
                    rows.append({**key, **metadata, **decomposition})
    return rows


def _fit_first_stages(data_dir):
    """Yield each study's key, standardized shocks, variables, complete-case months and OLS fit on the mean gaps."""
    for key, shocks, months in _load_studies(data_dir):
        shocks = _standardize(shocks)
        variables = [
            name
            for name in VARIABLES
            if any(month[f"cbi_{name}"] for month in months.values())
        ]
        gap_vectors = {
            t: [months[t][f"cbi_{name}"] for name in variables]
            for t in shocks
            if t in months
        }
        sample_months = [t for t in gap_vectors if complete(gap_vectors[t])]
        if variables and len(sample_months) >= 10:
            mean_gaps = np.nanmean(
                np.array([gap_vectors[t] for t in sample_months], dtype=float), axis=2
            ).tolist()
            yield key, shocks, variables, sample_months, ols(
                [shocks[t], *gaps] for t, gaps in zip(sample_months, mean_gaps)
            )


def gap_first_stage(data_dir):
    return [
        {**key, "variable": name, "r2": fit.r2}
        | select_columns(fit.estimate(i), "n", "beta", "se")
        for key, _, variables, _, fit in _fit_first_stages(data_dir)
        if fit.determines(*range(1, len(variables) + 1)) and np.ptp(fit.y) > 0
        for i, name in enumerate(variables, start=1)
    ]


def gap_response_decomposition(data_dir):
    rows = []
    for study, shocks, _, sample_months, first_stage in _fit_first_stages(data_dir):
        components = {
            "total": first_stage.y,
            "explained": first_stage.y - first_stage.residuals,
            "residual": first_stage.residuals,
        }
        lags = {t: lagged_values(shocks, t) for t in sample_months}
        designs = [
            {t: [value, *lags[t]] for t, value in zip(sample_months, values)}
            for values in components.values()
        ]
        check_all_horizons = study["series"] == "bcff" and study["aggregation"] in (
            "main",
            "none",
        )
        economy, horizons = study["economy_id"], (
            range(25) if check_all_horizons else SPOT_HORIZONS
        )
        for fits in zip(
            *(
                fit_outcomes(data_dir, economy, design, horizons=horizons)
                for design in designs
            )
        ):
            if all(fit.determines(1) for _, fit in fits):
                rss_values = [
                    (ols(fit.x[:, 1:].tolist()).residuals ** 2).sum() for _, fit in fits
                ]
                for component, (key, fit), rss in zip(components, fits, rss_values):
                    share = {
                        "weight": rss / rss_values[0],
                        "contribution": fit.beta[1] * rss / rss_values[0],
                    }
                    rows.append(
                        {
                            **key,
                            **study,
                            "component": component,
                            **fit.estimate(1),
                            **share,
                        }
                    )
    return rows
