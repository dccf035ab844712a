"""Aggregate announcement surprises into monthly shocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, ECONOMY_EVENT_KEY, ECONOMY_MONTH_KEY
from macroloom.functions.dates import format_month_label, month_number_from_date
from macroloom.functions.series import first_non_null, last_non_null
from macroloom.functions.sql import over
from macroloom.operators.reshape import (
    aggregate,
    aggregate_and_unpivot,
    with_columns,
    unpivot,
)
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.plans.shocks.policy_component import compute_event_shocks
from macroloom.registry import job
from macroloom.sources.tables import read_table

HEADLINE_SHOCKS = ("mp1", "ff4", "ed4")
STANDARDIZED_SHOCKS = (*HEADLINE_SHOCKS, "mps")
AGGREGATIONS = ("main", "first", "last", "sum")
# Aliases for the same aggregations, used by the gap studies and their snapshot.
GAP_AGGREGATIONS = {
    "main": "main",
    "month-last": "last",
    "month-first": "first",
    "month-sum": "sum",
}


def monthly_shock_expr(column: str, aggregation: str = "main") -> str:
    """Build the aggregate expression for a monthly shock. It ignores nulls and yields null, not 0, if no event qualifies.

    'main' takes the latest event in the main sample, 'first' and 'last' order by date, and 'sum' adds all events.
    """
    aggregates = {
        "main": last_non_null(column, "event_date", where="main = 1"),
        "first": first_non_null(column, "event_date"),
        "last": last_non_null(column, "event_date"),
        "sum": f"sum({column})",
    }
    if aggregation not in aggregates:
        raise ValueError(
            f"Unknown aggregation {aggregation!r}; choose one of {', '.join(AGGREGATIONS)}."
        )
    return aggregates[aggregation]


def aggregate_prepared_shocks(prepared_events: DataFrame) -> DataFrame:
    """Return one row per economy, month and headline shock that has a value, with a column per aggregation."""
    aggregates = {
        shock: {
            "n_events": f"count({shock})",
            **{
                f"month_{mode}": monthly_shock_expr(shock, mode)
                for mode in AGGREGATIONS
            },
        }
        for shock in HEADLINE_SHOCKS
    }
    events = deduplicate_announcements(prepared_events, ["main", *HEADLINE_SHOCKS])
    monthly_shocks = aggregate_and_unpivot(
        events, ECONOMY_MONTH_KEY, ["shock"], aggregates
    ).where("n_events > 0")
    return monthly_shocks.selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "shock",
        *aggregates["mp1"],
    )


def get_monthly_raw_shocks(raw_events: DataFrame) -> DataFrame:
    """Compute event shocks from the raw supplier's rows and apply :func:`get_latest_main_shocks`."""
    return get_latest_main_shocks(compute_event_shocks(raw_events))


def get_latest_main_shocks(events: DataFrame) -> DataFrame:
    """Return the latest non-null main-event value per economy and month, with one column per published shock."""
    main_events = with_columns(
        events.where("main = 1"), {"month_no": month_number_from_date("event_date")}
    )
    latest_exprs = {
        shock: last_non_null(shock, "struct(event_date, line_id)")
        for shock in STANDARDIZED_SHOCKS
    }
    return aggregate(main_events, ECONOMY_MONTH_KEY, latest_exprs)


def aggregate_raw_shocks(raw_events: DataFrame) -> DataFrame:
    """Aggregate the raw supplier's published shocks per economy, month and ``aggregation``, with one column per shock.

    Rows are first deduplicated by date using each shock's last non-null value; 'main' considers only main-sample rows.
    """
    daily_exprs = {
        **{shock: last_non_null(shock, "line_id") for shock in STANDARDIZED_SHOCKS},
        **{
            f"main_{shock}": last_non_null(shock, "line_id", where="main = 1")
            for shock in STANDARDIZED_SHOCKS
        },
    }
    daily_shocks = with_columns(
        aggregate(compute_event_shocks(raw_events), ECONOMY_EVENT_KEY, daily_exprs),
        {"month_no": month_number_from_date("event_date")},
    )
    monthly_exprs = {
        name: {shock: monthly_shock_expr(shock, mode) for shock in STANDARDIZED_SHOCKS}
        for name, mode in GAP_AGGREGATIONS.items()
    }
    monthly_exprs["main"] = {
        shock: monthly_shock_expr(f"main_{shock}", "last")
        for shock in STANDARDIZED_SHOCKS
    }
    return aggregate_and_unpivot(
        daily_shocks, ECONOMY_MONTH_KEY, ["aggregation"], monthly_exprs
    )


def standardize_shocks(
    monthly_shocks: DataFrame,
    shock_columns: Sequence[str],
    partition_by: Sequence[str] = ECONOMY_KEY,
) -> DataFrame:
    """Unpivot the shock columns to ``shock_value`` and divide by the series' standard deviation to get ``shock_std``.

    Values are not centered, so zero still means "no shock".
    """
    id_columns = [name for name in monthly_shocks.columns if name not in shock_columns]
    unpivoted = unpivot(
        monthly_shocks,
        id_columns,
        ["shock"],
        {shock: {"shock_value": shock} for shock in shock_columns},
    )
    series_window = over([*partition_by, "shock"])
    has_variance = (
        f"min(shock_value) {series_window} < max(shock_value) {series_window}"
    )
    return with_columns(
        unpivoted,
        {
            "shock_std": f"if({has_variance}, try_divide(shock_value, stddev(shock_value) {series_window}), NULL)"
        },
    )


@job
def monthly_shock_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shocks from announcement surprises using all four aggregations: main, first, last and sum."""
    return aggregate_prepared_shocks(read_table(spark, data_dir, "prepared_events"))


@job
def standardized_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shocks from the raw announcements, scaled to unit standard deviation."""
    monthly_shocks = get_monthly_raw_shocks(read_table(spark, data_dir, "raw_events"))
    shocks = standardize_shocks(monthly_shocks, STANDARDIZED_SHOCKS).where(
        "shock_value IS NOT NULL"
    )
    return shocks.selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "shock",
        "shock_value",
        "shock_std",
    )
