"""Reference implementations of the configured projections, scaled asset responses and snapshot catalogue."""

import math
import statistics
from itertools import product

from macroloom.catalog import MACRO_CONTROLS, STAFF_CONTROLS
from tests.brute_force.basics import MARKET_CONTROLS, complete, group_rows, month_no
from tests.brute_force.projections import (
    SPOT_HORIZONS,
    by_month,
    identified_estimates,
    lagged_values,
    fit_outcomes,
)
from tests.brute_force.rates import daily_rates_build, response_snapshot_publish
from tests.brute_force.regressions import ASSETS, Z90, ols
from tests.brute_force.shocks import event_table_build
from tests.support import cross_check

SHOCKS = ["mp1", "ff4", "ed4", "mps", "bs", "ns", "brw", "ff2", "dtffr"]


def _shock_column(shock):
    return "jk_ff2" if shock == "ff2" else shock


def monthly_shocks(data_dir, economy, shock, aggregation="main"):
    """Return the shock values and the selected event's market controls, each keyed by month."""
    months = by_month(data_dir, "monthly_macro_build")[economy]
    if shock == "dtffr":
        return {
            t: month["dtffr"]
            for t, month in months.items()
            if month["dtffr"] is not None
        }, {}
    events = [
        e
        for e in group_rows(event_table_build(data_dir), "economy_id")[economy]
        if e[_shock_column(shock)] is not None
    ]
    values, event_controls = {}, {}
    for month, month_events in group_rows(
        [e for e in events if aggregation != "main" or e["main"] == 1], "month"
    ).items():
        if (t := month_no(month)) in months:
            event = month_events[0] if aggregation == "first" else month_events[-1]
            values[t] = (
                sum(e[_shock_column(shock)] for e in month_events)
                if aggregation == "sum"
                else event[_shock_column(shock)]
            )
            event_controls[t] = [event[name] for name in MARKET_CONTROLS]
    return values, event_controls


def _build_design(data_dir, economy, shock, spec):
    months = by_month(data_dir, "monthly_macro_build")[economy]
    values, event_controls = monthly_shocks(
        data_dir, economy, shock, {"levels": "first", "summed": "sum"}.get(spec, "main")
    )
    if spec == "summed":
        values = {t: values.get(t, 0.0) for t in months}
    sample_rows = {}
    for t in values:
        month = months[t]
        in_sample_period = "1993-01" <= month["month"] <= "2025-12"
        in_pandemic = "2020-03" <= month["month"] <= "2021-03"
        if (
            in_sample_period
            and (spec == "summed" or not in_pandemic)
            and (spec == "levels" or month["zlb"] != 1)
        ):
            market = (
                event_controls.get(t, [None])
                if shock == "bs"
                else [month[name] for name in MARKET_CONTROLS if spec == "whitened"]
            )
            staff = [
                month[name] for name in STAFF_CONTROLS if spec in ("whitened", "levels")
            ]
            sample_rows[t] = [values[t], *market, *staff]
    complete_rows = {t: row for t, row in sample_rows.items() if complete(row)}
    innovations = (
        dict(zip(complete_rows, ols(complete_rows.values()).residuals))
        if complete_rows
        else {}
    )
    design = {}
    for t, row in complete_rows.items():
        design[t] = row + (
            [values.get(t - k) for k in range(1, 9)]
            if spec == "summed"
            else lagged_values(values, t)
        )
        if spec in ("whitened", "summed"):
            design[t] += [
                months.get(t - k, {}).get(name)
                for k in (1, 2, 3)
                for name in MACRO_CONTROLS
            ]
        if spec == "whitened":
            design[t] += lagged_values(innovations, t)
    return design


def _shock_size_stats(fit):
    residuals = ols(fit.x[:, 1:].tolist()).residuals
    rmse = math.sqrt((residuals**2).sum() / (fit.n - fit.k + 1))
    return {"shock_rmse": rmse, "shock_sd": statistics.stdev(fit.x[:, 1])}


def _anchored_factors(fits):
    for key, fit in fits:
        if (key["outcome"], key["h"]) == ("ffr", 0) and fit.determines(1):
            return {
                **_shock_size_stats(fit),
                "ffr_50bp": 0.5 / fit.beta[1] if fit.beta[1] else None,
            }
    return {}


def configured_projection(data_dir):
    rows = []
    scale_modes = {"whitened": "shock_rmse", "levels": "ffr_50bp", "summed": "shock_sd"}
    for economy, shock, spec in product(
        list(by_month(data_dir, "monthly_macro_build")), SHOCKS, scale_modes
    ):
        design = _build_design(data_dir, economy, shock, spec)
        fits = list(
            fit_outcomes(data_dir, economy, design, spec == "levels", SPOT_HORIZONS)
        )
        rows += identified_estimates(
            fits,
            spec=spec,
            shock=shock,
            factor=_anchored_factors(fits).get(scale_modes[spec]),
        )
    return rows


def scaled_asset_responses(data_dir):
    rows = []
    for (economy, events), shock in product(
        group_rows(event_table_build(data_dir), "economy_id").items(), SHOCKS[:-1]
    ):
        impact_fits = fit_outcomes(
            data_dir,
            economy,
            _build_design(data_dir, economy, shock, "default"),
            horizons=[0],
        )
        policy_factor = _anchored_factors(impact_fits).get("ffr_50bp")
        for controls in [MARKET_CONTROLS] if shock == "bs" else [MARKET_CONTROLS, []]:
            regressors = (_shock_column(shock), *controls)
            fits = {
                asset: ols(
                    [event[name] for name in (asset, *regressors)] for event in events
                )
                for asset in ASSETS
            }
            fits = {
                asset: fit for asset, fit in fits.items() if fit and fit.determines(1)
            }
            ust2y_beta = fits["ust2y"].beta[1] if "ust2y" in fits else 0
            key_fields = {
                "economy_id": economy,
                "shock": shock,
                "with_controls": bool(controls),
            }
            for asset, fit in fits.items():
                factors = {
                    **_shock_size_stats(fit),
                    "ffr_50bp": policy_factor,
                    "ust2y_10bp": 0.1 / ust2y_beta if ust2y_beta else None,
                }
                for mode, factor in factors.items():
                    if factor is not None:
                        beta = fit.beta[1] * factor
                        se = fit.se[1] * abs(factor)
                        scaled = dict(
                            factor=factor,
                            beta=beta,
                            se=se,
                            lo=beta - Z90 * se,
                            hi=beta + Z90 * se,
                        )
                        rows.append(
                            {
                                **key_fields,
                                "scale_mode": mode,
                                "asset": asset,
                                "n": fit.n,
                                "k": fit.k,
                                **scaled,
                            }
                        )
    return rows


def snapshot_catalogue_publish(data_dir):
    events = event_table_build(data_dir)
    daily = daily_rates_build(data_dir)
    months = cross_check(data_dir, "monthly_macro_build")
    entries = [
        *(
            ("shock", name, name.upper(), None, events, _shock_column(name))
            for name in [*SHOCKS[:-1], "gss"]
        ),
        ("shock", "dtffr", "Target FFR Change", None, months, "dtffr"),
        ("outcome", "unrate", "Unemployment", "diff", months, "unrate"),
        ("outcome", "cpi", "CPI", "logdiff100", months, "cpiaucsl"),
        ("outcome", "pce", "PCE", "logdiff100", months, "pcepi"),
        ("outcome", "ip", "Industrial Production", "logdiff100", months, "indpro"),
        ("outcome", "ffr", "Federal Funds Rate", "diff", months, "ffr"),
        ("outcome", "ebp", "Excess Bond Premium", "diff", months, "ebp"),
        ("rate_outcome", "ffr", "Federal Funds Rate", "diff", daily, "rate_ffr"),
        ("rate_outcome", "tb3m", "3-Month Treasury", "diff", daily, "rate_3m"),
        ("rate_outcome", "gsw1y", "1-Year Treasury", "diff", daily, "rate_1y"),
        ("rate_outcome", "gsw2y", "2-Year Treasury", "diff", daily, "rate_2y"),
    ]
    published_economies = [
        row["economy_id"]
        for row in response_snapshot_publish(data_dir)
        if row["status"] == "published"
    ]
    rows = []
    for economy, (kind, name, label, transform, table, column) in product(
        published_economies, entries
    ):
        observations = [
            row
            for row in table
            if row["economy_id"] == economy and row[column] is not None
        ]
        obs_months = [
            row.get("month") or str(row["obs_date"])[:7] for row in observations
        ]
        rows.append(
            {
                "economy_id": economy,
                "kind": kind,
                "name": name,
                "label": label,
                "transform": transform,
            }
            | {
                "is_default": column in ("mp1", "rate_ffr"),
                "observations": len(obs_months),
            }
            | {
                "first_month": min(obs_months, default=None),
                "last_month": max(obs_months, default=None),
            }
        )
    return rows
