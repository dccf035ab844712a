"""Select the months in an estimation sample and assign a shock to each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    ECONOMY_KEY,
    ECONOMY_MONTH_KEY,
    PANDEMIC_MONTHS,
    SAMPLE_YEARS,
    SHOCK_LAGS,
)
from macroloom.functions.dates import (
    format_month_label,
    month_number,
    year_from_month_number,
)
from macroloom.functions.nested import record, double_array
from macroloom.functions.series import calendar_lags, event_lag, event_lags
from macroloom.functions.sql import case_when, literal, alias_expressions
from macroloom.operators.reshape import aggregate, with_columns, join_on_keys
from macroloom.operators.timeseries import find_contiguous_blocks
from macroloom.plans.monthly.macro import build_macro_calendar
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.plans.shocks.monthly import monthly_shock_expr
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class SampleSpec:
    """Filters that select the months used in a fit. Excluded months are still used as lags and leads."""

    years: tuple[int, int] = SAMPLE_YEARS
    include_zlb: bool = False
    include_covid: bool = False
    exclude_unscheduled: bool = False

    @property
    def excluded_by(self) -> str:
        """SQL expression for a month's first exclusion reason: 'years', 'covid', 'zlb', 'unscheduled' or null."""
        pandemic_start, pandemic_end = (
            month_number(*month) for month in PANDEMIC_MONTHS
        )
        exclusion_rules = {
            "years": f"{year_from_month_number('month_no')} NOT BETWEEN {self.years[0]} AND {self.years[1]}"
        }
        if not self.include_covid:
            exclusion_rules["covid"] = (
                f"month_no BETWEEN {pandemic_start} AND {pandemic_end}"
            )
        if not self.include_zlb:
            exclusion_rules["zlb"] = "zlb = 1"
        if self.exclude_unscheduled:
            exclusion_rules["unscheduled"] = "unscheduled"
        return case_when(
            {
                condition: literal(reason)
                for reason, condition in exclusion_rules.items()
            }
        )

    @property
    def includes(self) -> str:
        """SQL predicate that is true for months in the sample."""
        return f"{self.excluded_by} IS NULL"


def aggregate_monthly_shock(
    events: DataFrame,
    shock: str,
    aggregation: str = "main",
    details: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``shock`` by month, with the date and ``details`` of its source event (the last event for a sum)."""
    event_expr = monthly_shock_expr(
        record(["event_date", *details]),
        "last" if aggregation == "sum" else aggregation,
    )
    aggregates = {"shock": monthly_shock_expr(shock, aggregation), "event": event_expr}
    months = aggregate(
        events.where(f"{shock} IS NOT NULL"), ECONOMY_MONTH_KEY, aggregates
    )
    return months.selectExpr(*ECONOMY_MONTH_KEY, "shock", "event.*")


def build_shock_calendar(
    months: DataFrame,
    prepared_events: DataFrame,
    shock: str = "mp1",
    aggregation: str = "main",
    details: Sequence[str] = (),
) -> DataFrame:
    """Join monthly ``shock``, ``shock_or_zero``, ``event_date`` and ``unscheduled`` columns to the macro calendar."""
    events = deduplicate_announcements(
        prepared_events, ["main", "unscheduled", shock, *details]
    )
    joined_df = join_on_keys(
        months,
        ECONOMY_MONTH_KEY,
        aggregate_monthly_shock(events, shock, aggregation, ["unscheduled", *details]),
    )
    return with_columns(
        joined_df,
        {"shock_or_zero": "coalesce(shock, 0D)", "unscheduled": "unscheduled <=> 1"},
    )


def lagged_shocks(num_lags: int, impute_zeros: bool = False) -> str:
    """Return a SQL array of shock lags over months with a shock, or over calendar months if ``impute_zeros`` is set."""
    if impute_zeros:
        return calendar_lags(["shock_or_zero"], num_lags, ECONOMY_KEY, "month_no")
    return double_array(event_lags("shock", num_lags, ECONOMY_KEY, "month_no"))


def find_sample_blocks(
    months: DataFrame, sample: SampleSpec = SampleSpec()
) -> DataFrame:
    """Find the contiguous blocks of months in each economy's sample."""
    return find_contiguous_blocks(
        months.where(sample.includes), ECONOMY_KEY, "month_no"
    ).selectExpr(
        *ECONOMY_KEY,
        "block_no",
        f"{format_month_label('first_period')} AS first_month",
        f"{format_month_label('last_period')} AS last_month",
        "periods AS months",
        "gap_before",
        "is_longest",
    )


@job
def estimation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's shock, with and without zero imputation, and its default-sample exclusion reason."""
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    return build_shock_calendar(
        build_macro_calendar(macro), prepared_events
    ).selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "event_date",
        "shock",
        "shock_or_zero",
        "unscheduled",
        f"{SampleSpec().excluded_by} AS excluded_by",
    )


@job
def shock_lag_design(
    spark: SparkSession, data_dir: str, shock_lags: int = SHOCK_LAGS
) -> DataFrame:
    """Compute event-spaced and calendar-spaced lags of the monthly shock, and the event lags' lookback in months."""
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    oldest_lag_month = event_lag(
        "if(shock IS NULL, NULL, month_no)", shock_lags, ECONOMY_KEY, "month_no"
    )
    columns = {
        "month": format_month_label("month_no"),
        "shock": "shock",
        "event_lags": lagged_shocks(shock_lags),
        "calendar_lags": lagged_shocks(shock_lags, impute_zeros=True),
        "months_back": f"month_no - {oldest_lag_month}",
    }
    return build_shock_calendar(
        build_macro_calendar(macro), prepared_events
    ).selectExpr(*ECONOMY_KEY, *alias_expressions(columns))


@job
def contiguous_sample_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous blocks of months in each economy's default sample, measure the gaps and flag the longest block."""
    return find_sample_blocks(
        build_macro_calendar(read_table(spark, data_dir, "macro_months"))
    )
