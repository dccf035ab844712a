"""Find input rows that downstream jobs would drop because of a missing or invalid date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY
from macroloom.functions.sql import literal, alias_expressions
from macroloom.operators.partitioning import scratch_tables, skew_join
from macroloom.operators.reshape import aggregate, union_all
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.strictness import DATE_COLUMN_RULES, date_error_expr
from macroloom.sources.tables import MissingInputError, has_tables, read_raw_table

DATE_QUARANTINE = Table("date_quarantine")

_LOAD_KEYS = ("source", *ECONOMY_KEY)


def undated_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows without a valid date, with their table (``source``), raw value (``cell``) and error (``problem``)."""

    def check_dates(table: str, df: DataFrame) -> DataFrame:
        error_exprs = {
            "cell": f"string({DATE_COLUMN_RULES[table].column})",
            "problem": date_error_expr(df, table),
        }
        return df.selectExpr(
            f"{literal(table)} AS source",
            "line_id",
            *ECONOMY_KEY,
            *alias_expressions(error_exprs),
        )

    return union_all(*(check_dates(*item) for item in tables.items())).where(
        "problem IS NOT NULL"
    )


def flag_first_invalid(errors_df: DataFrame) -> DataFrame:
    """Add a ``first_invalid`` flag marking the first invalid row per source table and economy."""
    first_invalid_df = aggregate(
        errors_df.where("problem = 'invalid'"),
        _LOAD_KEYS,
        {"first_line_id": "min(line_id)"},
    )
    return skew_join(errors_df, first_invalid_df, _LOAD_KEYS).selectExpr(
        *errors_df.columns, "coalesce(line_id = first_line_id, false) AS first_invalid"
    )


@job
def strict_date_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every input row with a missing or invalid date, and flag where a strict load would fail.

    Tables missing from the input folder are skipped. This job never fails on a bad date, even in strict mode.
    """
    tables = {
        name: read_raw_table(spark, data_dir, name)
        for name in DATE_COLUMN_RULES
        if has_tables(spark, data_dir, name)
    }
    if not tables:
        raise MissingInputError(
            f"{data_dir} holds none of the tables {', '.join(DATE_COLUMN_RULES)}."
        )
    with scratch_tables(spark) as materialize, OutputFolder(
        spark, output_dir
    ).new_version() as version:
        return version.replace(
            DATE_QUARANTINE, flag_first_invalid(materialize(undated_lines(tables)))
        )
