"""Upsert corrections and late-arriving months into the stored monthly macro table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, MACRO_CONTROLS, MACRO_LEVELS
from macroloom.functions.dates import format_month_label
from macroloom.functions.nested import record
from macroloom.functions.numbers import finite
from macroloom.functions.sql import apply_to_columns, alias_expressions
from macroloom.operators.partitioning import split_by_range
from macroloom.operators.reshape import aggregate
from macroloom.plans.monthly.macro import filter_dated_months
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table

MONTH_KEYS = (*ECONOMY_KEY, "month")
MEASURES = (*MACRO_LEVELS, *MACRO_CONTROLS)


def _merge_months(rows: DataFrame) -> DataFrame:
    """Deduplicate to the row with the highest ``line_id`` per economy and month, keeping the lowest ``first_line_id``."""
    aggregates = {
        "line_id": "max(line_id)",
        "first_line_id": "min(first_line_id)",
        "winner": f"max_by({record(['daten', 'zlb', *MEASURES])}, line_id)",
    }
    return aggregate(rows, MONTH_KEYS, aggregates).selectExpr(
        *MONTH_KEYS, "line_id", "first_line_id", "winner.*"
    )


MONTHS = Table("macro_months", keys=("month", *ECONOMY_KEY), merge=_merge_months)
UNDATED_LINES = Table("undated_lines", keys=("line_id",))


def merge_macro_lines(output: OutputFolder, lines: DataFrame) -> None:
    """Idempotently upsert one batch into the stored table, and its undated rows into a report table."""
    months = filter_dated_months(lines).selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "line_id",
        "line_id AS first_line_id",
        "daten",
        "zlb",
        *alias_expressions(apply_to_columns(finite, MEASURES)),
    )
    undated = lines.where("daten IS NULL").select("line_id", *ECONOMY_KEY)
    with output.new_version() as version:
        version.upsert_all({MONTHS: _merge_months(months), UNDATED_LINES: undated})


@job
def macro_months_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert macro rows into a stored table with one row per economy and month, committing in ``loads`` batches."""
    output = OutputFolder(spark, output_dir)
    for batch in split_by_range(
        read_table(spark, data_dir, "macro_months"), "line_id", loads
    ):
        merge_macro_lines(output, batch)
    return output.read(MONTHS)
