"""Build the monthly macro table used to estimate impulse responses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    ECONOMY_KEY,
    ECONOMY_MONTH_KEY,
    FUTURES_SURPRISES,
    MACRO_CONTROLS,
    MACRO_LEVELS,
    MARKET_CONTROLS,
    MARKET_MOVES,
    STAFF_CONTROLS,
    VAR_CONTROLS,
    VAR_OUTCOMES,
)
from macroloom.functions.dates import format_month_label, month_number_from_date
from macroloom.functions.numbers import finite, log_level
from macroloom.functions.series import first_difference, first_non_null
from macroloom.functions.sql import apply_to_columns, alias_expressions
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import aggregate, with_columns, join_on_keys, pivot
from macroloom.plans.monthly.staff import staff_controls
from macroloom.plans.rates.daily import monthly_yield_from_files
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

# Market moves that also exist as columns in the macro table.
MONTHLY_MARKET_MOVES = ("ust2y", "sp500")
# All measures that the monthly table selects from the macro table.
MONTHLY_MEASURES = (
    *MACRO_LEVELS,
    *MACRO_CONTROLS,
    *MARKET_CONTROLS,
    *MONTHLY_MARKET_MOVES,
)

# VAR outcome -> (side series, fallback expression for nulls).
_VAR_SOURCES = {
    "var_y2": ("y2", "mean_2y"),
    "var_logcpi": ("logcpi", log_level("cpiaucsl")),
    "var_logip": ("logip", log_level("indpro")),
    "var_ebp": ("ebp", "ebp"),
}
_VAR_INPUTS = ("cpiaucsl", "indpro", "ebp")
_DERIVED_COLUMNS = ("tffr", "dtffr", *VAR_OUTCOMES, *VAR_CONTROLS)

# Event sums override the macro table's market moves, whereas event market controls only fill nulls. Staff controls
# come from the events when the supplier provided them, and fall back to the staff forecast editions.
EVENT_OVERRIDES = {
    **{
        name: (
            f"coalesce(event_{name}, {name})"
            if name in MONTHLY_MARKET_MOVES
            else f"event_{name}"
        )
        for name in MARKET_MOVES
    },
    **{name: f"coalesce({name}, event_{name})" for name in MARKET_CONTROLS},
    **{name: f"coalesce(event_{name}, {name})" for name in STAFF_CONTROLS},
}


def filter_dated_months(macro: DataFrame) -> DataFrame:
    """Drop macro rows with a null date and add ``month_no``."""
    return with_columns(
        macro.where("daten IS NOT NULL"), {"month_no": month_number_from_date("daten")}
    )


def build_macro_calendar(macro: DataFrame, measures: Iterable[str] = ()) -> DataFrame:
    """Deduplicate to the last row per economy and month, selecting ``daten``, ``zlb`` and the given measures."""
    columns = {"daten": "daten", "zlb": "zlb", **apply_to_columns(finite, measures)}
    return keep_last(filter_dated_months(macro), ECONOMY_MONTH_KEY, "line_id", columns)


def pivot_monthly_side_series(
    side_series: DataFrame, series_by_column: Mapping[str, str], pick: str = "max_by"
) -> DataFrame:
    """Pivot side series to columns, using each month's last value (first with ``pick='min_by'``), even if null."""
    dated = with_columns(
        side_series.where("obs_date IS NOT NULL"),
        {"month_no": month_number_from_date("obs_date")},
    )
    return pivot(
        dated,
        ECONOMY_MONTH_KEY,
        "series",
        series_by_column,
        f"{pick}({finite('obs_value')}, line_id)",
    )


def with_target_change(months: DataFrame) -> DataFrame:
    """Add ``dtffr``, the change in the target rate since the economy's previous available month."""
    return with_columns(
        months, {"dtffr": first_difference("tffr", ECONOMY_KEY, "month_no")}
    )


def with_outcomes(
    months: DataFrame, side_series: DataFrame, yields: DataFrame
) -> DataFrame:
    """Add the target rate and the VAR variables and controls.

    Null values fall back to computed series, such as the monthly means in ``yields``. ``<variable>_is_filled``
    flags the rows where the fallback applies.
    """
    series_by_column = {
        "tffr": "tffr",
        **{outcome: name for outcome, (name, _) in _VAR_SOURCES.items()},
        **dict(zip(VAR_CONTROLS, MARKET_CONTROLS)),
    }
    joined = join_on_keys(
        months,
        ECONOMY_MONTH_KEY,
        pivot_monthly_side_series(side_series, series_by_column),
        yields,
    )
    fill_exprs = {
        outcome: f"coalesce({outcome}, {fallback})"
        for outcome, (_, fallback) in _VAR_SOURCES.items()
    }
    null_flags = {
        f"{outcome}_is_filled": f"{outcome} IS NULL" for outcome in _VAR_SOURCES
    }
    return with_target_change(with_columns(joined, {**null_flags, **fill_exprs}))


def build_macro_outcomes(
    macro: DataFrame,
    side_series: DataFrame,
    yields: DataFrame,
    measures: Iterable[str] = (),
) -> DataFrame:
    """Build monthly macro rows with the :func:`with_outcomes` columns, their inputs and any extra ``measures``."""
    return with_outcomes(
        build_macro_calendar(macro, [*measures, *_VAR_INPUTS]), side_series, yields
    )


def read_macro_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_macro_outcomes` on the tables in ``data_dir``. Side series and yield files are optional."""
    side_series, files = read_tables(
        spark, data_dir, "side_series", "landed_files", optional=True
    )
    return build_macro_outcomes(
        read_table(spark, data_dir, "macro_months"),
        side_series,
        monthly_yield_from_files(files),
    )


def event_aggregate_expr(column: str) -> str:
    """Return the monthly aggregate expression: a sum for moves and surprises, the first non-null value for controls."""
    return (
        f"sum({column})"
        if column in (*MARKET_MOVES, *FUTURES_SURPRISES)
        else first_non_null(column, "event_date")
    )


def aggregate_events_by_month(
    prepared_events: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Aggregate each column per economy and month with :func:`event_aggregate_expr`, as ``event_<column>``."""
    aggregates = {f"event_{name}": event_aggregate_expr(name) for name in columns}
    return aggregate(
        deduplicate_announcements(prepared_events, columns),
        ECONOMY_MONTH_KEY,
        aggregates,
    )


def build_monthly_table(
    months: DataFrame, prepared_events: DataFrame, staff_editions: DataFrame
) -> DataFrame:
    """Join the monthly macro outcomes with event aggregates and controls, keeping every macro month.

    ``months`` is the output of :func:`build_macro_outcomes` with ``MONTHLY_MEASURES``, and ``staff_editions`` holds
    the staff controls.
    """
    macro_columns = (*MACRO_LEVELS, *MACRO_CONTROLS)
    return join_on_keys(
        months,
        ECONOMY_MONTH_KEY,
        aggregate_events_by_month(prepared_events, EVENT_OVERRIDES),
        staff_editions,
    ).selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "daten",
        "zlb",
        *macro_columns,
        *_DERIVED_COLUMNS,
        *alias_expressions(EVENT_OVERRIDES),
    )


@job
def macro_outcomes_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly macro rows with the target rate, its change, and the VAR variables and controls."""
    months = read_macro_outcomes(spark, data_dir)
    return months.selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "daten",
        *_DERIVED_COLUMNS,
    )


@job
def monthly_macro_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full monthly table: macro data, VAR variables, summed market moves, and market and staff controls."""
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    side_series, files, staff_forecasts = read_tables(
        spark, data_dir, "side_series", "landed_files", "staff_forecasts", optional=True
    )
    months = build_macro_outcomes(
        macro, side_series, monthly_yield_from_files(files), MONTHLY_MEASURES
    )
    return build_monthly_table(
        months, prepared_events, staff_controls(files, staff_forecasts)
    )
