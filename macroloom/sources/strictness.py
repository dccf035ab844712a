"""Date validation rules, and a strict mode in which a load fails on an invalid date."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from macroloom.functions.dates import parse_date, compact_date, is_month_label
from macroloom.functions.sql import case_when, literal, is_in

# Set this config key to "true" to enable strict loading for all jobs.
STRICT_SETTING = "spark.macroloom.strictLoads"

# Values treated as a missing date. Any other unparseable value is invalid.
MISSING_DATE_VALUES = ("", "NA", "NaN", "nan")


class DateColumnRule(NamedTuple):
    """A table's date ``column``, and a function that builds the SQL predicate to validate its string values."""

    column: str
    is_valid: Callable[[str], str] = lambda expr: f"{parse_date(expr)} IS NOT NULL"


DATE_COLUMN_RULES = {
    "prepared_events": DateColumnRule("event_date"),
    "macro_months": DateColumnRule("daten"),
    "futures_curve": DateColumnRule("curve_date"),
    "side_series": DateColumnRule("obs_date"),
    "raw_events": DateColumnRule("date_text"),
    "staff_forecasts": DateColumnRule(
        "gbdate", lambda expr: f"{compact_date(expr)} IS NOT NULL"
    ),
    "consensus_forecasts": DateColumnRule("ym", is_month_label),
    "panel_gaps": DateColumnRule("ym", is_month_label),
}


def is_strict(spark: SparkSession, override: bool | None = None) -> bool:
    """Return whether strict mode is on: ``override`` if given, else the session's ``STRICT_SETTING`` (default off)."""
    return (
        spark.conf.get(STRICT_SETTING, "false").lower() == "true"
        if override is None
        else override
    )


def date_error_expr(lines: DataFrame, table: str) -> str:
    """Return a SQL expression that is 'missing' or 'invalid' for rows without a valid date, and null otherwise."""
    column, is_valid = DATE_COLUMN_RULES[table]
    if lines.schema[column].dataType == DateType():
        return f"if({column} IS NULL, 'missing', NULL)"
    is_missing = f"{column} IS NULL OR {is_in(f'trim({column})', MISSING_DATE_VALUES)}"
    return case_when(
        {is_missing: "'missing'", f"NOT ({is_valid(column)})": "'invalid'"}
    )


def checked_strictly(lines: DataFrame, table: str) -> DataFrame:
    """Add a check that fails the scan on an invalid date or a malformed CSV record, identifying it in the error.

    Missing dates are allowed. Every row is validated, including those that the job later filters out.
    """
    format_args_by_condition = {}
    if "record_problem" in lines.columns:
        message = literal(f"Table {table}, record %s of %s is malformed: %s.")
        format_args_by_condition["record_problem IS NOT NULL"] = (
            f"{message}, record_no, file_path, record_problem"
        )
    if table in DATE_COLUMN_RULES:
        message = literal(
            f"Table {table}, line %s (economy %s) has the invalid date '%s'."
        )
        is_invalid = f"{date_error_expr(lines, table)} = 'invalid'"
        format_args_by_condition[is_invalid] = (
            f"{message}, line_id, economy_id, {DATE_COLUMN_RULES[table].column}"
        )
    if not format_args_by_condition:
        return lines
    error_exprs = {
        condition: f"raise_error(format_string({format_args}))"
        for condition, format_args in format_args_by_condition.items()
    }
    # spark_partition_id() is nondeterministic, which blocks predicate pushdown, so no later filter can skip this check.
    return lines.where(case_when(error_exprs, otherwise="spark_partition_id() >= 0"))
