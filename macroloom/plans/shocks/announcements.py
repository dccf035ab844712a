"""Parse the two suppliers' announcement tables and deduplicate them to one row per announcement."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import BREAKEVENS, ECONOMY_KEY, ECONOMY_EVENT_KEY
from macroloom.functions.dates import (
    parse_date,
    month_number_from_date,
    parse_slash_date,
)
from macroloom.functions.numbers import finite, parse_number
from macroloom.functions.series import has_next_period
from macroloom.functions.sql import apply_to_columns, literal, alias_expressions
from macroloom.operators.partitioning import many_to_many_join
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import with_columns, with_columns_evaluated_once, pivot
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

# Shock series estimated by external researchers for each announcement date.
EXTERNAL_SHOCKS = ("brw", "ns")

# Event column -> the raw supplier's futures contract.
RAW_TERMS = {
    f"jk_{contract}": contract
    for contract in ("ff2", "ff3", *(f"ed{n}" for n in range(2, 9)))
}

# Event flags. A meeting defaults to planned and scheduled unless the supplier's data says otherwise.
FLAGS = {
    "main": "main",
    "unscheduled": "unscheduled",
    "nzlb": "nzlb",
    "possible": "coalesce(possible, 1)",
    "scheduled": "coalesce(scheduled, try_subtract(1, coalesce(unscheduled, 0)))",
}
_DERIVED_COLUMNS = {
    **FLAGS,
    **{
        name: finite(f"({nominal} - {real})")
        for name, (nominal, real) in BREAKEVENS.items()
    },
}


def filter_dated_lines(prepared_events: DataFrame) -> DataFrame:
    """Keep prepared rows with a non-null ``event_date``, including duplicates."""
    return prepared_events.where("event_date IS NOT NULL")


def deduplicate_announcements(
    prepared_events: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Keep the last row per economy and announcement date, with its ``line_id`` and ``month_no``.

    All values come from that row. ``columns`` may include flags, breakevens and supplier measures; non-finite measures
    become null.
    """
    value_exprs = {name: _DERIVED_COLUMNS.get(name) or finite(name) for name in columns}
    events = keep_last(
        filter_dated_lines(prepared_events),
        ECONOMY_EVENT_KEY,
        "line_id",
        {"line_id": "line_id", **value_exprs},
    )
    return with_columns(events, {"month_no": month_number_from_date("event_date")})


def pivot_external_shocks(
    side_series: DataFrame, agg_expr: str = f"max_by({finite('obs_value')}, line_id)"
) -> DataFrame:
    """Pivot to one column per external shock series, by economy and date. ``agg_expr`` defaults to the last value."""
    dated = side_series.where("obs_date IS NOT NULL").withColumnRenamed(
        "obs_date", "event_date"
    )
    return pivot(
        dated,
        ECONOMY_EVENT_KEY,
        "series",
        {name: name for name in EXTERNAL_SHOCKS},
        agg_expr,
    )


def join_external_shocks(
    prepared_events: DataFrame, side_series: DataFrame
) -> DataFrame:
    """Left join dated rows to the external shock series, returning every combination of matches."""
    external_dfs = [
        side_series.where(
            f"series = {literal(name)} AND obs_date IS NOT NULL"
        ).selectExpr(
            *ECONOMY_KEY,
            "obs_date AS event_date",
            f"line_id AS {name}_line_id",
            f"{finite('obs_value')} AS {name}",
        )
        for name in EXTERNAL_SHOCKS
    ]
    joined = many_to_many_join(
        filter_dated_lines(prepared_events).select("line_id", *ECONOMY_EVENT_KEY),
        external_dfs,
        ECONOMY_EVENT_KEY,
    )
    return joined.select(
        "line_id",
        *ECONOMY_EVENT_KEY,
        *(f"{name}_line_id" for name in EXTERNAL_SHOCKS),
        *EXTERNAL_SHOCKS,
    )


def parse_raw_lines(raw_events: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep raw rows with a valid ``M/d/yyyy`` date, including duplicates, and parse ``columns`` as numbers."""
    dated = with_columns_evaluated_once(
        raw_events, {"event_date": parse_slash_date("date_text")}
    ).where("event_date IS NOT NULL")
    return dated.selectExpr(
        "line_id",
        *ECONOMY_EVENT_KEY,
        *alias_expressions(apply_to_columns(parse_number, columns)),
    )


def extract_raw_futures_terms(raw_events: DataFrame) -> DataFrame:
    """Extract the futures terms from the last raw row of each announcement date, accepting either date format.

    ``ff2_next_month_row`` is 1 if the next calendar month, which the second contract covers, has an announcement.
    """
    dated = with_columns_evaluated_once(
        raw_events, {"event_date": parse_date("date_text")}
    ).where("event_date IS NOT NULL")
    terms = keep_last(
        dated,
        ECONOMY_EVENT_KEY,
        "line_id",
        {name: parse_number(contract) for name, contract in RAW_TERMS.items()},
    )
    return with_columns(
        terms,
        {
            "ff2_next_month_row": f"int({has_next_period(ECONOMY_KEY, month_number_from_date('event_date'))})"
        },
    )


@job
def raw_event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw futures terms per announcement date and flag whether the next month has an announcement."""
    return extract_raw_futures_terms(read_table(spark, data_dir, "raw_events"))


@job
def event_shock_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both external shock series to every announcement row, keeping all matches for duplicate dates."""
    return join_external_shocks(
        *read_tables(spark, data_dir, "prepared_events", "side_series")
    )
