"""Reference implementations of the shock jobs, computing principal components by SVD of the data matrix."""

import statistics
from functools import cache
from itertools import combinations

import numpy as np

from tests.brute_force.basics import (
    MARKET_CONTROLS,
    complete,
    date,
    finite_or_none,
    group_rows,
    number,
    select_columns,
)
from tests.support import cross_check, table_rows

FUTURES = ["ed1", "ed2", "ed3", "ed4"]
CURVE_POINTS = ["ff2", "ed2", "ed3", "ed4", "ed5", "ed6", "ed7", "ed8"]
RAW_TERMS = [*(f"jk_{name}" for name in ["ff3", *CURVE_POINTS]), "ff2_next_month_row"]


def _futures_values(row):
    return [finite_or_none(row[name]) for name in FUTURES]


def _fit_scorer(training_rows):
    """Fit the first principal component on the training rows and return a function that scores a row."""
    data = np.array([_futures_values(row) for row in training_rows])
    if not len(data) or np.ptp(data[:, 3]) == 0:
        return lambda row: None
    center = data.mean(axis=0)
    scale = np.where(np.ptp(data, axis=0) == 0, 1, data.std(axis=0))
    loading = np.linalg.svd((data - center) / scale, full_matrices=False)[2][0]
    slope = statistics.linear_regression(
        list((data - center) / scale @ loading), list(data[:, 3])
    ).slope
    return lambda row: (
        0.01 * ((_futures_values(row) - center) / scale @ loading) / slope
        if complete(_futures_values(row))
        else None
    )


def _load_raw_events(data_dir):
    lines = [
        {
            **{
                name: number(value) if isinstance(value, str) else value
                for name, value in row.items()
            },
            "event_date": date(row["date_text"], r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        }
        for row in table_rows(data_dir, "raw_events")
    ]
    return group_rows(
        [line for line in lines if line["event_date"]], "economy_id"
    ).values()


def _filter_complete_main_events(lines):
    return [
        line for line in lines if line["main"] == 1 and complete(_futures_values(line))
    ]


@cache
def policy_shock_component(data_dir):
    matches = group_rows(cross_check(data_dir, "event_shock_matches"), "line_id")
    dated_lines = [
        line for line in table_rows(data_dir, "prepared_events") if line["event_date"]
    ]
    rows = []
    for lines in group_rows(dated_lines, "economy_id").values():
        training_rows = [
            line
            for line in lines
            if complete(_futures_values(line))
            for _ in matches[line["line_id"]]
        ]
        can_fit = (
            len(training_rows) >= 4
            and np.std([_futures_values(line) for line in training_rows], axis=0).min()
            >= 1e-12
        )
        scorer = _fit_scorer(training_rows if can_fit else [])
        for line in lines:
            rows.append(
                {
                    **select_columns(line, "line_id", "economy_id", "event_date"),
                    "n_fit": len(training_rows),
                    "score": scorer(line),
                }
            )
    return rows


@cache
def event_shocks_build(data_dir):
    rows = []
    for lines in _load_raw_events(data_dir):
        scorer = _fit_scorer(_filter_complete_main_events(lines))
        for line in lines:
            values = {
                **select_columns(line, "mp1", "ff4", "ed4", *MARKET_CONTROLS),
                "mps": scorer(line),
            }
            rows.append(
                {
                    **select_columns(line, "line_id", "economy_id", "event_date"),
                    "month": line["event_date"].isoformat()[:7],
                    "scheduled": (
                        None
                        if line["unscheduled"] is None
                        else int(line["unscheduled"] == 0)
                    ),
                    "main": None if line["main"] is None else int(line["main"]),
                    **{
                        name: None if value is None else round(float(value), 5)
                        for name, value in values.items()
                    },
                }
            )
    return rows


def event_shock_records(data_dir):
    return [
        {
            **select_columns(row, *row.keys() - MARKET_CONTROLS),
            "rtn": select_columns(row, *MARKET_CONTROLS),
        }
        for row in event_shocks_build(data_dir)
    ]


def out_of_sample_shock_scores(data_dir):
    rows = []
    for lines in _load_raw_events(data_dir):
        main_events = _filter_complete_main_events(lines)
        for line in lines:
            training_rows = [
                event
                for event in main_events
                if event["event_date"].year < line["event_date"].year
            ]
            score = (
                _fit_scorer(training_rows)(line) if len(training_rows) >= 4 else None
            )
            rows.append(
                {
                    **select_columns(line, "line_id", "economy_id", "event_date"),
                    "n_fit": len(training_rows),
                    "score": score,
                }
            )
    return rows


@cache
def standardized_shocks(data_dir):
    latest_shocks = {}
    for line in sorted(
        event_shocks_build(data_dir),
        key=lambda line: (line["event_date"], line["line_id"]),
    ):
        for shock in ("mp1", "ff4", "ed4", "mps"):
            if line["main"] == 1 and line[shock] is not None:
                row = {
                    **select_columns(line, "economy_id", "month"),
                    "shock": shock,
                    "shock_value": line[shock],
                }
                latest_shocks[line["economy_id"], line["month"], shock] = row
    rows = []
    for series in group_rows(latest_shocks.values(), "economy_id", "shock").values():
        values = [row["shock_value"] for row in series]
        stddev = statistics.stdev(values) if len(set(values)) > 1 else None
        rows += [
            {**row, "shock_std": stddev and row["shock_value"] / stddev}
            for row in series
        ]
    return rows


def _fit_curve_factors(data_dir):
    complete_curves = [
        row for row in cross_check(data_dir, "futures_curve_wide") if row["complete"]
    ]
    for economy, curves in group_rows(complete_curves, "economy_id").items():
        if len(curves) >= 4:
            data = np.array(
                [[curve[point] for point in CURVE_POINTS] for curve in curves]
            )
            _, singular_values, (pc1, pc2, *_) = np.linalg.svd(
                data - data.mean(axis=0), full_matrices=False
            )
            loadings = [
                pc1 if pc1[1:].sum() >= 0 else -pc1,
                pc2 if pc2[0] >= 0 else -pc2,
            ]
            yield economy, curves, data, np.array(loadings), singular_values**2 / (
                singular_values**2
            ).sum()


def curve_factor_loadings(data_dir):
    return [
        {
            "economy_id": economy,
            "horizon": point.upper(),
            "n": len(curves),
            "center": data[:, index].mean(),
            "loading_1": loadings[0, index],
            "loading_2": loadings[1, index],
            "share_1": variance_shares[0],
            "share_2": variance_shares[1],
        }
        for economy, curves, data, loadings, variance_shares in _fit_curve_factors(
            data_dir
        )
        for index, point in enumerate(CURVE_POINTS)
    ]


def curve_factor_scores(data_dir):
    return [
        {
            **select_columns(curve, "economy_id", "curve_date"),
            "gss_pc1": pc1,
            "gss_pc2": pc2,
        }
        for _, curves, data, loadings, _ in _fit_curve_factors(data_dir)
        for curve, (pc1, pc2) in zip(curves, (data - data.mean(axis=0)) @ loadings.T)
    ]


@cache
def event_table_build(data_dir):
    side_series = group_rows(
        table_rows(data_dir, "side_series"), "series", "economy_id", "obs_date"
    )
    factors = group_rows(curve_factor_scores(data_dir), "economy_id", "curve_date")
    terms = group_rows(
        cross_check(data_dir, "raw_event_terms"), "economy_id", "event_date"
    )
    scores = {row["line_id"]: row["score"] for row in policy_shock_component(data_dir)}
    supplied_shocks = {
        (line["economy_id"], name)
        for line in table_rows(data_dir, "prepared_events")
        for name in ("mps", "bs")
        if line["event_date"] and finite_or_none(line[name]) is not None
    }
    rows = []
    for line in cross_check(data_dir, "last_event_lines"):
        join_key = (line["economy_id"], line["event_date"])
        row = {
            name: value
            for name, value in line.items()
            if name not in ("line_id", "ff4_mr")
        }
        for name in ("brw", "ns"):
            row[name] = (
                finite_or_none(side_series[name, *join_key][-1]["obs_value"])
                if side_series[name, *join_key]
                else None
            )
        for name, source in {
            "gss": "gss_pc1",
            "gss_pc1": "gss_pc1",
            "gss_pc2": "gss_pc2",
        }.items():
            row[name] = factors[join_key][0][source] if factors[join_key] else None
        row.update(
            select_columns(terms[join_key][0], *RAW_TERMS)
            if terms[join_key]
            else dict.fromkeys(RAW_TERMS)
        )
        if row["possible"] is None:
            row["possible"] = 1
        if row["scheduled"] is None:
            row["scheduled"] = 1 - (row["unscheduled"] or 0)
        if (line["economy_id"], "mps") not in supplied_shocks:
            row["mps"] = scores[line["line_id"]]
        if (line["economy_id"], "bs") not in supplied_shocks:
            row["bs"] = row["mps"]
        rows.append(row)
    return sorted(rows, key=lambda row: row["event_date"])


def shock_series_correlations(data_dir):
    rows = []
    for economy, events in group_rows(
        event_table_build(data_dir), "economy_id"
    ).items():
        for a, b in combinations(
            ["brw", "ed4", "ff4", "gss", "jk_ff2", "mp1", "ns"], 2
        ):
            complete_events = [
                event for event in events if complete([event[a], event[b]])
            ]
            x = [event[a] for event in complete_events]
            y = [event[b] for event in complete_events]
            corr = (
                statistics.correlation(x, y)
                if len(complete_events) >= 3 and len(set(x)) > 1 and len(set(y)) > 1
                else None
            )
            rows.append(
                {
                    "economy_id": economy,
                    "shock_a": a,
                    "shock_b": b,
                    "n": len(complete_events),
                    "correlation": corr,
                }
            )
    return rows
