"""Aggregate and window expressions for time series.

The window expressions assume one row per series and period. This bounds each window partition to at most one row per
calendar day, regardless of how many raw records the series was built from.
"""

from __future__ import annotations

from collections.abc import Sequence

from macroloom.functions.nested import double_array
from macroloom.functions.sql import let, over


def first_non_null(value: str, order_by: str, where: str = "true") -> str:
    """Aggregate to the earliest non-null value. A plain ``min_by`` would return null if the earliest row's value is null."""
    return f"min_by({value}, if({value} IS NOT NULL AND {where}, {order_by}, NULL))"


def last_non_null(value: str, order_by: str, where: str = "true") -> str:
    """Aggregate to the latest non-null value."""
    return f"max_by({value}, if({value} IS NOT NULL AND {where}, {order_by}, NULL))"


def first_difference(value: str, partition_by: Sequence[str], period: str) -> str:
    """Compute the difference from the previous row, even across calendar gaps."""
    return f"{value} - lag({value}) {over(partition_by, period)}"


def event_lag(value: str, offset: int, partition_by: Sequence[str], period: str) -> str:
    """Return the ``offset``-th preceding non-null value, regardless of calendar distance."""
    return f"lag({value}, {offset}) IGNORE NULLS {over(partition_by, period)}"


def event_lags(
    value: str, num_lags: int, partition_by: Sequence[str], period: str
) -> list[str]:
    """Return event lags 1 to ``num_lags``, most recent first."""
    return [
        event_lag(value, offset, partition_by, period)
        for offset in range(1, num_lags + 1)
    ]


def value_at_period_offset(
    value: str, offset: int, partition_by: Sequence[str], period: str
) -> str:
    """Return the value exactly ``offset`` periods later (earlier if negative); null if that period has no row."""
    return f"first({value}) {over(partition_by, period, _range_frame(offset, offset))}"


def calendar_lags(
    values: Sequence[str], num_lags: int, partition_by: Sequence[str], period: str
) -> str:
    """Build a flat array of all values lagged by 1 to ``num_lags`` periods, ordered by lag; null for missing periods."""
    if not num_lags:
        return double_array([])
    window = over(partition_by, period, _range_frame(-num_lags, -1))
    values_by_period = f"map_from_entries(collect_list(struct({period}, {double_array(values)})) {window})"
    lagged = f"coalesce(try_element_at(nearby, {period} - steps), {double_array(['NULL'] * len(values))})"
    return let(
        "nearby",
        values_by_period,
        f"flatten(transform(sequence(1, {num_lags}), steps -> {lagged}))",
    )


def has_next_period(partition_by: Sequence[str], period: str) -> str:
    """Check whether the series has a row in the next calendar period."""
    return f"count(1) {over(partition_by, period, _range_frame(1, 1))} > 0"


def _range_frame(start: int, end: int) -> str:
    bounds = (
        f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
        for offset in (start, end)
    )
    return "RANGE BETWEEN " + " AND ".join(bounds)
