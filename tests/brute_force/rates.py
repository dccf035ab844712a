"""Reference implementations of the rate jobs, parsing each landed file individually."""

import csv
import datetime
import io
import json
import re
from collections import defaultdict
from functools import cache

import pandas as pd

from tests.brute_force.basics import (
    date,
    finite_or_none,
    group_rows,
    number,
    select_columns,
)
from tests.support import cross_check, table_rows

RATES = ["rate_ffr", "rate_3m", "rate_1y", "rate_2y"]
FEEDS = [
    "ffr_csv",
    "bill_csv",
    "bill_mirror",
    "curve_web",
    "curve_local",
    "ffr_json",
    "ffr_dta",
    "meeting_map",
]


def _parse_iso_date(text):
    return date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def _parse_csv_records(feed, text):
    lines = [line for line in re.split(r"\r?\n", text) if line]
    while lines and feed.startswith("curve") and not lines[0].startswith("Date,"):
        lines.pop(0)
    if not lines:
        return None
    header, *rows = (
        [cell.strip(" ") for cell in next(csv.reader([line]))] for line in lines
    )
    date_column = "observation_date" if "observation_date" in header else "date"
    required_columns = {
        "ffr_csv": [date_column, "DFF"],
        "bill_csv": [date_column, "DGS3MO"],
        "bill_mirror": ["date", "yield_3m" if "yield_3m" in header else header[-1]],
        "meeting_map": ["FOMCdate", "GBdate"],
    }.get(feed, ["Date", "SVENY01", "SVENY02"])
    if not set(required_columns) <= set(header):
        return None
    cells = [
        [dict(zip(header, row)).get(name) for name in required_columns] for row in rows
    ]
    if feed == "meeting_map":
        date_pairs = [[date(cell, r"\d{8}", "%Y%m%d") for cell in row] for row in cells]
        return [
            (meeting_date if greenbook_date else None,)
            for meeting_date, greenbook_date in date_pairs
        ]
    return [(_parse_iso_date(row[0]), *map(number, row[1:])) for row in cells]


def _parse_json_records(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    elements = (
        document["refRates"] if isinstance(document.get("refRates"), list) else []
    )
    return [
        (
            _parse_iso_date(element.get("effectiveDate")),
            number(str(element.get("percentRate"))),
        )
        for element in elements
        if isinstance(element, dict) and element.get("type") == "EFFR"
    ]


def _parse_stata_records(content):
    try:
        table = pd.read_stata(io.BytesIO(content), convert_dates=False)[
            ["fomc", "FFR"]
        ].astype(float)
    except Exception:
        return None
    epoch = datetime.date(1960, 1, 1)
    return [
        (
            None if pd.isna(day) else epoch + datetime.timedelta(day),
            finite_or_none(rate),
        )
        for day, rate in table.to_numpy()
    ]


def parse_file_records(file):
    """Parse a landed file into (date, *values) tuples, or return None if it is unreadable."""
    if file["feed"] == "ffr_dta":
        return _parse_stata_records(file["file_bytes"])
    text = (file["file_text"] or "").removeprefix("\N{BOM}")
    return (
        _parse_json_records(text)
        if file["feed"] == "ffr_json"
        else _parse_csv_records(file["feed"], text)
    )


@cache
def _load_daily_feed_records(data_dir):
    """Return (economy, feed) -> date -> (file id, values), keeping the last record for each date."""
    records_by_feed = defaultdict(dict)
    for file in table_rows(data_dir, "landed_files"):
        for day, *values in (
            (parse_file_records(file) or []) if file["feed"] in FEEDS else []
        ):
            if day:
                records_by_feed[file["economy_id"], file["feed"]][day] = (
                    file["file_id"],
                    values,
                )
    return records_by_feed


def select_rate_sources(data_dir, economy):
    """Return (name, records by date) for the overnight, bill and curve sources, with None for a missing source."""
    records = {
        feed: _load_daily_feed_records(data_dir)[economy, feed] for feed in FEEDS
    }
    records["ffr_splice"] = {**records["ffr_dta"], **records["ffr_json"]}
    source_priorities = [
        ("ffr_csv", "ffr_splice"),
        ("bill_csv", "bill_mirror"),
        ("curve_web", "curve_local"),
    ]
    return [
        next(((name, records[name]) for name in group if records[name]), None)
        for group in source_priorities
    ]


def stata_rate_ingest(data_dir):
    return [
        {
            **select_columns(file, "file_id", "economy_id"),
            "row_no": row_no,
            "obs_date": day,
            "rate": rate,
        }
        for file in group_rows(table_rows(data_dir, "landed_files"), "feed")["ffr_dta"]
        for row_no, (day, rate) in enumerate(parse_file_records(file) or [], start=1)
        if day
    ]


def landed_file_validation(data_dir):
    rows = []
    for file in table_rows(data_dir, "landed_files"):
        records = parse_file_records(file) if file["feed"] in FEEDS else None
        dates = [record[0] for record in records or [] if record[0]]
        error_checks = {
            "unknown_feed": file["feed"] not in FEEDS,
            "empty": not file[
                "file_bytes" if file["feed"] == "ffr_dta" else "file_text"
            ],
            "unreadable": records is None,
            "no_rows": not dates,
        }
        rows.append(
            {
                **select_columns(file, "file_id", "economy_id", "feed"),
                "status": next(
                    (name for name, failed in error_checks.items() if failed), "ok"
                ),
                "records": len(records or []),
                "dated": len(dates),
                "first_date": min(dates, default=None),
                "last_date": max(dates, default=None),
            }
        )
    return rows


def overnight_rate_splice(data_dir):
    rows = []
    for economy in group_rows(table_rows(data_dir, "landed_files"), "economy_id"):
        stata_rates, json_rates = (
            _load_daily_feed_records(data_dir)[economy, feed]
            for feed in ("ffr_dta", "ffr_json")
        )
        for day, (file_id, (rate,)) in {**stata_rates, **json_rates}.items():
            feed = "ffr_json" if day in json_rates else "ffr_dta"
            lineage = {
                "feed": feed,
                "file_id": file_id,
                "in_both": day in stata_rates and day in json_rates,
            }
            rows.append(
                {"economy_id": economy, "obs_date": day, "rate_ffr": rate, **lineage}
            )
    return rows


@cache
def daily_rates_build(data_dir):
    rows = []
    for economy in group_rows(table_rows(data_dir, "landed_files"), "economy_id"):
        sources = select_rate_sources(data_dir, economy)
        if not all(sources):
            continue
        source_names, (ffr, bill, curve) = zip(*sources)
        for day in {*ffr, *bill, *curve}:
            source_widths = [(ffr, 1), (bill, 1), (curve, 2)]
            values = [
                value
                for records, width in source_widths
                for value in records.get(day, (None, [None] * width))[1]
            ]
            if values != [None] * 4:
                selected_sources = dict(
                    zip(["ffr_source", "bill_source", "curve_source"], source_names)
                )
                rows.append(
                    {
                        "economy_id": economy,
                        "obs_date": day,
                        **dict(zip(RATES, values)),
                        **selected_sources,
                    }
                )
    return rows


@cache
def daily_window_responses(data_dir):
    daily_rates = {
        (row["economy_id"], row["obs_date"]): row for row in daily_rates_build(data_dir)
    }

    def find_latest_observation(event, rate, offsets):
        dates = (event["event_date"] + datetime.timedelta(offset) for offset in offsets)
        rows = (daily_rates.get((event["economy_id"], day), {}) for day in dates)
        return next((row for row in rows if row.get(rate) is not None), None)

    rows = []
    for event in cross_check(data_dir, "last_event_lines"):
        for rate in RATES:
            before = find_latest_observation(event, rate, range(-1, -8, -1))
            for offset in (0, 1, 7, 30):
                after = find_latest_observation(
                    event, rate, range(offset, max(offset - 7, 0) - 1, -1)
                )
                if before and after:
                    rows.append(
                        {
                            **select_columns(event, "economy_id", "event_date"),
                            "rate": rate,
                            "offset_days": offset,
                            "before_date": before["obs_date"],
                            "after_date": after["obs_date"],
                            "rate_change": after[rate] - before[rate],
                        }
                    )
    return rows


def response_snapshot_publish(data_dir):
    files, events, macro = (
        group_rows(table_rows(data_dir, name), "economy_id")
        for name in ("landed_files", "prepared_events", "macro_months")
    )
    output_tables = {
        "daily_rows": group_rows(daily_rates_build(data_dir), "economy_id"),
        "event_rows": group_rows(
            cross_check(data_dir, "last_event_lines"), "economy_id"
        ),
        "monthly_rows": group_rows(
            cross_check(data_dir, "last_macro_lines"), "economy_id"
        ),
    }
    rows = []
    for economy in {*files, *events, *macro}:
        sources = select_rate_sources(data_dir, economy)
        status = "published" if all(sources) else "no_daily_source"
        if economy not in events or economy not in macro:
            status = "missing_input"
        is_published = status == "published"
        row_counts = {
            name: len(table[economy]) if is_published else 0
            for name, table in output_tables.items()
        }
        source_names = [source[0] if is_published else None for source in sources]
        selected_sources = dict(
            zip(["ffr_source", "bill_source", "curve_source"], source_names)
        )
        rows.append(
            {"economy_id": economy, "status": status, **row_counts, **selected_sources}
        )
    return rows
