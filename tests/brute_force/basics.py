"""Pure Python helpers for parsing numbers and dates and for grouping rows."""

import datetime
import math
import re
from collections import defaultdict

MARKET_CONTROLS = ["nfp_surp", "nfp_12m", "sp500_3m", "slope_3m", "bcom_3m", "tr_skew"]


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    return finite_or_none(float(text))


def date(text, pattern, date_format):
    if not isinstance(text, str) or not re.fullmatch(
        pattern, text.strip(" "), re.ASCII
    ):
        return None
    try:
        return datetime.datetime.strptime(text.strip(" "), date_format).date()
    except ValueError:
        return None


def month_no(date_or_label):
    text = str(date_or_label)
    return int(text[:4]) * 12 + int(text[5:7])


def complete(values):
    return all(value is not None for value in values)


def group_rows(rows, *columns):
    """Group rows by the given columns, preserving order. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[name] for name in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
        ].append(row)
    return groups


def select_columns(row, *columns):
    return {name: row[name] for name in columns}
