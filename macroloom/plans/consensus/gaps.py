"""Gaps between the staff and consensus forecasts, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import CONSENSUS_SERIES, ECONOMY_KEY, ECONOMY_MONTH_KEY
from macroloom.functions.dates import (
    compact_date,
    format_month_label,
    month_number_from_date,
    quarter_number_from_date,
)
from macroloom.functions.nested import double_array
from macroloom.functions.numbers import finite
from macroloom.operators.precedence import keep_first
from macroloom.operators.reshape import with_columns, join_on_keys, pivot, unpivot
from macroloom.plans.consensus.months import (
    GAP_VECTORS,
    LEVEL_VECTORS,
    UNEMPLOYMENT_SERIES,
    get_series_months,
    copy_from_donor_series,
)
from macroloom.plans.monthly.staff import EDITION, HORIZONS, meetings
from macroloom.registry import job
from macroloom.sources.tables import read_tables

# Forecast variable -> sheet name in the staff forecasts.
GAP_SHEETS = {"cpi": "gPCPI", "rgdp": "gRGDP", "un": "UNEMP"}


def get_monthly_staff_forecasts(files_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return the forecast edition used at each month's first meeting, with that edition's last record per sheet."""
    meetings_df = with_columns(
        meetings(files_df), {"month_no": month_number_from_date("meeting_date")}
    )
    first_meetings_df = keep_first(
        meetings_df,
        ECONOMY_MONTH_KEY,
        "struct(meeting_date, record_no)",
        ["edition_date"],
    )
    forecasts_df = with_columns(staff_df, {"edition_date": compact_date("gbdate")})
    latest_forecast_expr = f"max_by({double_array(map(finite, HORIZONS))}, line_id)"
    return join_on_keys(
        first_meetings_df,
        EDITION,
        pivot(forecasts_df, EDITION, "sheet", GAP_SHEETS, latest_forecast_expr),
    )


def compute_staff_consensus_gaps(
    consensus_df: DataFrame, files_df: DataFrame, staff_df: DataFrame
) -> DataFrame:
    """Compute the staff minus survey forecast for the same target quarter, alongside the supplier-provided gap.

    Survey horizons are relative to the survey month's quarter and staff horizons to the edition's quarter, so the two
    may be offset.
    """
    surveys_df = get_series_months(
        consensus_df, CONSENSUS_SERIES, {**GAP_VECTORS, **LEVEL_VECTORS}
    )
    with_unemployment_df = copy_from_donor_series(
        surveys_df, dict.fromkeys(["cbi_un", "raw_un"], UNEMPLOYMENT_SERIES)
    )
    monthly_df = join_on_keys(
        with_unemployment_df,
        ECONOMY_MONTH_KEY,
        get_monthly_staff_forecasts(files_df, staff_df),
        how="inner",
    )
    columns_by_variable = {
        name: {"levels": f"raw_{name}", "supplied": f"cbi_{name}", "line": name}
        for name in GAP_SHEETS
    }
    variables_df = unpivot(
        monthly_df,
        [*ECONOMY_MONTH_KEY, "series", "edition_date"],
        ["variable"],
        columns_by_variable,
    )
    horizons_df = variables_df.selectExpr(
        "*", "posexplode(levels) AS (h, survey)"
    ).where("survey IS NOT NULL")
    staff_horizon_idx = f"int(month_no DIV 3 + h - {quarter_number_from_date('edition_date')} + {HORIZONS.index('f0')})"
    return with_columns(
        horizons_df,
        {
            "month": format_month_label("month_no"),
            "staff": f"get(line, {staff_horizon_idx})",
        },
    ).selectExpr(
        *(
            *ECONOMY_KEY,
            "month",
            "series",
            "variable",
            "h",
            "edition_date",
            "staff",
            "survey",
        ),
        *("staff - survey AS gap", "supplied[h] AS supplied_gap"),
    )


@job
def consensus_gap_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly staff-consensus forecast gaps from the meeting mapping, staff editions and survey levels."""
    return compute_staff_consensus_gaps(
        *read_tables(
            spark, data_dir, "consensus_forecasts", "landed_files", "staff_forecasts"
        )
    )
