"""Numeric expressions. Missing values are always null: NaN, infinities and unparseable strings are converted to null."""

from __future__ import annotations

from macroloom.functions.sql import literal

INFINITY = "double('inf')"

# Matches a decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"if(abs({value}) < {INFINITY}, {value}, NULL)"


def parse_number(text: str) -> str:
    """Parse a string as a finite double; null if invalid. A plain cast would also accept ``1f`` and ``0x1p3``."""
    number = (
        f"try_cast(if({text} RLIKE {literal(DECIMAL_PATTERN)}, {text}, NULL) AS double)"
    )
    # Modulo infinity preserves finite numbers and turns an overflow such as 1e999 into NaN, without parsing twice.
    return f"nanvl({number} % {INFINITY}, NULL)"


def rounded(value: str, digits: int = 5) -> str:
    """Round to ``digits`` decimal places; null if not finite. Avoids the slow decimal path of ``bround``."""
    scale = literal(10.0**digits)
    # Above this magnitude, the spacing between adjacent doubles exceeds the rounding precision.
    limit = literal(2.0**53 / 10**digits)
    return f"if(abs({value}) < {limit}, rint({value} * {scale}) / {scale} + 0D, {finite(value)})"


def log_level(index: str) -> str:
    """Compute ``100 * ln(index)``; null if the index is not positive."""
    return f"100D * ln({index})"


def rounded_percent(count: str, total: str) -> str:
    """Compute ``count / total`` as an integer percentage, rounding half up; null if the total is 0."""
    return f"int((200 * {count} + {total}) div nullif(2 * {total}, 0))"


def exceeds_tolerance(value: str, tolerance: float) -> str:
    """Check whether the absolute value is strictly greater than the tolerance."""
    return f"abs({value}) > {literal(float(tolerance))}"
