"""Date and period expressions. Months and quarters are indexed from year 0, so period offsets are simple subtractions."""

from __future__ import annotations

from macroloom.functions.sql import literal

YEAR_PATTERN = r"(?!0000)\d{4}"
TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _trim_if_matches(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"^ *{pattern} *\z")
    return f"if({text} RLIKE {anchored_pattern}, trim({text}), NULL)"


def iso_date(text: str, allow_time: bool = False) -> str:
    """Parse a ``yyyy-MM-dd`` date; null if invalid. With ``allow_time``, a trailing ``HH:mm:ss`` is ignored."""
    pattern = rf"{YEAR_PATTERN}-\d\d-\d\d" + (
        f"(?: {TIME_OF_DAY_PATTERN})?" if allow_time else ""
    )
    return f"try_cast({_trim_if_matches(text, pattern)} AS date)"


def compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date; null if invalid."""
    pattern = rf"{YEAR_PATTERN}\d\d\d\d"
    return f"try_to_date({_trim_if_matches(text, pattern)}, 'yyyyMMdd')"


def parse_slash_date(text: str) -> str:
    """Parse an ``M/d/yyyy`` date with optional leading zeros; null if invalid."""
    pattern = rf"\d\d?/\d\d?/{YEAR_PATTERN}"
    return f"try_to_date({_trim_if_matches(text, pattern)}, 'M/d/yyyy')"


def parse_date(text: str) -> str:
    """Parse a date in ``yyyy-MM-dd`` (with an optional time) or ``M/d/yyyy`` format; null if invalid."""
    return f"coalesce({iso_date(text, allow_time=True)}, {parse_slash_date(text)})"


def is_month_label(text: str) -> str:
    """Check whether the text matches ``yyyy-MM`` exactly."""
    pattern = literal(r"^\d{4}-(?:0[1-9]|1[0-2])\z")
    return f"{text} RLIKE {pattern}"


def month_number(year: str | int, month: str | int) -> str:
    """Convert a year and month to a month index."""
    return f"({year} * 12 + {month} - 1)"


def month_number_from_date(date: str) -> str:
    """Convert a date to a month index."""
    return month_number(f"year({date})", f"month({date})")


def parse_month_label(text: str) -> str:
    """Parse a ``yyyy-MM`` string into a month index."""
    return month_number(
        f"try_cast(substr({text}, 1, 4) AS int)",
        f"try_cast(substr({text}, 6, 2) AS int)",
    )


def year_from_month_number(month_no: str) -> str:
    """Extract the year from a month index."""
    return f"int({month_no} div 12)"


def format_month_label(month_no: str) -> str:
    """Format a month index as ``yyyy-MM``."""
    return f"concat(lpad(string({month_no} div 12), 4, '0'), '-', lpad(string({month_no} % 12 + 1), 2, '0'))"


def quarter_number(year: str, quarter: str) -> str:
    """Convert a year and quarter to a quarter index."""
    return f"(bigint({year}) * 4 + {quarter} - 1)"


def quarter_number_from_date(date: str) -> str:
    """Convert a date to a quarter index."""
    return quarter_number(f"year({date})", f"quarter({date})")


def format_utc_timestamp(timestamp: str) -> str:
    """Format a naive UTC timestamp as ``2025-03-04T12:27:52.000Z``. Unlike ``date_format``, ignores the session time zone."""
    text = f"string({timestamp})"
    return f"concat(substr({text}, 1, 10), 'T', substr({text}, 12, 8), '.', rpad(substr({text}, 21, 3), 3, '0'), 'Z')"
