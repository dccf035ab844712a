"""Reference implementations of the snapshot metadata, computed from the published results."""

from macroloom.catalog import MACRO_CONTROLS
from tests.brute_force.basics import MARKET_CONTROLS, finite_or_none, group_rows
from tests.brute_force.rates import (
    daily_rates_build,
    overnight_rate_splice,
    response_snapshot_publish,
)
from tests.brute_force.shocks import event_table_build
from tests.support import cross_check, table_rows

EVENT_ORIGINS = {
    **dict.fromkeys(["mp1", "ff4", "ed4", "mps", "bs"], "prepared_events"),
    **{
        "jk_ff2": "raw_events",
        "ns": "side_series",
        "brw": "side_series",
        "gss": "futures_curve",
    },
}


def _month_range(months):
    return {
        "first_month": min(months, default=None),
        "last_month": max(months, default=None),
    }


def _values_with_origins(data_dir, manifest):
    """Yield (row, frequency, month, series, origin) for every series value."""
    splice_feeds = {
        (row["economy_id"], row["obs_date"]): row["feed"]
        for row in overnight_rate_splice(data_dir)
    }
    for row in daily_rates_build(data_dir):
        ffr_feed = (
            splice_feeds[row["economy_id"], row["obs_date"]]
            if row["ffr_source"] == "ffr_splice"
            else "ffr_csv"
        )
        curve_feed = row["curve_source"]
        feeds = {
            "rate_ffr": ffr_feed,
            "rate_3m": row["bill_source"],
            "rate_1y": curve_feed,
            "rate_2y": curve_feed,
        }
        yield from (
            (row, "daily-window", str(row["obs_date"])[:7], *series_origin)
            for series_origin in feeds.items()
        )

    lines = group_rows(
        (
            line
            for line in table_rows(data_dir, "prepared_events")
            if line["event_date"]
        ),
        "economy_id",
    )
    for row in event_table_build(data_dir):
        origins = dict(EVENT_ORIGINS)
        for name, fallback in (("mps", "principal_component"), ("bs", "mps")):
            if all(
                finite_or_none(line[name]) is None for line in lines[row["economy_id"]]
            ):
                origins[name] = fallback
        yield from (
            (row, "event", row["month"], *series_origin)
            for series_origin in origins.items()
        )

    side_values = {
        (line["economy_id"], str(line["obs_date"])[:7], line["series"]): finite_or_none(
            line["obs_value"]
        )
        for line in table_rows(data_dir, "side_series")
    }
    for row in cross_check(data_dir, "macro_outcomes_build"):
        yield row, "monthly", row["month"], "dtffr", "side_series"
        for name in ("y2", "logcpi", "logip", "ebp"):
            fallback = (
                manifest[row["economy_id"]]["curve_source"]
                if name == "y2"
                else "macro_months"
            )
            has_side_value = (
                side_values.get((row["economy_id"], row["month"], name)) is not None
            )
            yield row, "monthly", row["month"], f"var_{name}", (
                "side_series" if has_side_value else fallback
            )


def series_origins_publish(data_dir):
    manifest = {row["economy_id"]: row for row in response_snapshot_publish(data_dir)}
    group_keys = ("economy_id", "series", "origin", "frequency")
    observations = [
        {
            **dict(zip(group_keys, (row["economy_id"], series, origin, frequency))),
            "month": month,
        }
        for row, frequency, month, series, origin in _values_with_origins(
            data_dir, manifest
        )
        if row[series] is not None
        and manifest[row["economy_id"]]["status"] == "published"
    ]
    return [
        {
            **dict(zip(group_keys, key)),
            "observations": len(rows),
            **_month_range([row["month"] for row in rows]),
        }
        for key, rows in group_rows(observations, *group_keys).items()
    ]


def _forecast_choices(months, events, shocks):
    """Yield (kind, name, label, rows with data) for every forecast option."""
    standardized = group_rows(
        (row for row in shocks if row["shock_std"] is not None), "shock"
    )
    yield from (
        ("shock", f"{name}_std", name.upper(), standardized[name])
        for name in ("mp1", "ff4", "ed4", "mps")
    )
    for name, label in (("gss_pc1", "GSS PC1"), ("gss_pc2", "GSS PC2")):
        yield "shock", name, label, [row for row in months if row[name] is not None]
    for name, label in (("bcff", "BCFF"), ("bcei", "BCEI"), ("combined", "Combined")):
        yield "series", name, f"{label} consensus", [
            row for row in months if row["series"] == name
        ]
    for name in ("cpi", "rgdp", "un", "ffr"):
        yield "gap", name, None, [
            row for row in months if row[f"cbi_{name}"] is not None
        ]
    for kind, names in (
        ("market_control", MARKET_CONTROLS),
        ("macro_control", MACRO_CONTROLS),
    ):
        yield from (
            (kind, name, None, [row for row in months if row[name] is not None])
            for name in names
        )
    yield "aggregation", "main", None, [row for row in events if row["main"] == 1]
    yield from (
        ("aggregation", f"month-{mode}", None, events)
        for mode in ("last", "first", "sum")
    )


def _values_match(old, new):
    if isinstance(old, dict) and isinstance(new, dict):
        return old.keys() == new.keys() and all(
            _values_match(old[key], new[key]) for key in old
        )
    if isinstance(old, list) and isinstance(new, list):
        return len(old) == len(new) and all(map(_values_match, old, new))
    return (
        abs(old - new) <= 1e-9
        if isinstance(old, float) and new is not None
        else old == new
    )
