"""Parse the raw survey responses, which have one wide row of string columns per forecaster and quarter."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, REVISION_VARIABLES, RevisionVariable
from macroloom.functions.numbers import parse_number
from macroloom.functions.sql import (
    all_not_null,
    apply_to_columns,
    case_when,
    alias_expressions,
    is_in,
    over,
)
from macroloom.operators.partitioning import repartition_small_input
from macroloom.operators.reshape import aggregate, with_columns, unpivot
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table


class RevisionCell(NamedTuple):
    """The variable and forecast horizon that identify a revision column."""

    variable: str
    horizon: str


CELL_FIELDS = RevisionCell._fields
CELL_COLUMNS = tuple(
    column for variable in REVISION_VARIABLES for column in variable.cells.values()
)
QUARTER_KEYS = ("economy_id", "survey_year", "survey_quarter")
IS_DATED = all_not_null(["survey_year", "survey_quarter"])

# Strings that represent a missing answer. Any other non-numeric text is classified as 'junk'.
NULL_MARKERS = ("", ".", "NA")

SURVEY_CELLS = Table("survey_cells")
UNDATED_RESPONSES = Table("undated_responses")


def get_revision_cells(
    variables: Sequence[RevisionVariable] = REVISION_VARIABLES,
) -> dict[RevisionCell, tuple[str, float]]:
    """Map each cell to its column name and the tolerance beyond which a value counts as a revision."""
    return {
        RevisionCell(variable.name, horizon): (column, variable.tolerance)
        for variable in variables
        for horizon, column in variable.cells.items()
    }


def filter_dated_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a non-null survey year and quarter."""
    return responses.where(IS_DATED)


def cast_responses(responses: DataFrame) -> DataFrame:
    """Select the quarter keys and cast the revision columns to numbers. Blank and invalid values become null."""
    return responses.selectExpr(
        *QUARTER_KEYS, *alias_expressions(apply_to_columns(parse_number, CELL_COLUMNS))
    )


def survey_cells(responses: DataFrame) -> DataFrame:
    """Unpivot distinct dated responses to one row per non-null cell, with a ``cell_state`` of number, blank or junk."""
    metadata_columns = ("economy_id", "forecaster_id", "survey_year", "survey_quarter")
    dated = repartition_small_input(filter_dated_responses(responses), ["response_id"])
    deduplicated = dated.selectExpr(
        "response_id", *metadata_columns, *CELL_COLUMNS
    ).distinct()
    text_columns = {
        cell: {"text": column} for cell, (column, _) in get_revision_cells().items()
    }
    cells = unpivot(
        deduplicated, ["response_id", *metadata_columns], CELL_FIELDS, text_columns
    ).where("text IS NOT NULL")
    state_expr = case_when(
        {
            "revision IS NOT NULL": "'number'",
            is_in("trim(text)", NULL_MARKERS): "'blank'",
        },
        "'junk'",
    )
    typed = with_columns(cells, {"revision": parse_number("text")})
    return typed.selectExpr(
        "response_id",
        *CELL_FIELDS,
        *metadata_columns,
        f"{state_expr} AS cell_state",
        "revision",
    )


def build_quarter_index(responses: DataFrame) -> DataFrame:
    """Number each economy's survey quarters chronologically and count their responses and distinct forecasters."""
    count_exprs = {
        "responses": "count(1)",
        "forecasters": "count(DISTINCT forecaster_id)",
    }
    quarter_window = over(ECONOMY_KEY, "survey_year, survey_quarter")
    return aggregate(
        filter_dated_responses(responses), QUARTER_KEYS, count_exprs
    ).selectExpr(
        *QUARTER_KEYS,
        "concat(survey_year, 'Q', survey_quarter) AS label",
        f"row_number() {quarter_window} AS period_no",
        f"lead(survey_year) {quarter_window} IS NULL AS is_latest",
        *count_exprs,
    )


@job
def survey_cells_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw responses as a typed long-format table, and report those missing a year or quarter."""
    responses = read_table(spark, data_dir, "survey_responses")
    undated = responses.where(f"NOT {IS_DATED}").selectExpr(
        "response_id", "forecaster_id", *QUARTER_KEYS, "received_at"
    )
    with OutputFolder(spark, output_dir).new_version() as version:
        cells, _ = version.replace_all(
            {
                SURVEY_CELLS: survey_cells(responses),
                UNDATED_RESPONSES: undated.distinct(),
            }
        )
    return cells


@job
def survey_quarter_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the survey quarters available for each economy, flagging the latest as the report default."""
    return build_quarter_index(read_table(spark, data_dir, "survey_responses"))
