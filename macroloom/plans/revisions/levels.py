"""Compute revisions, nowcast errors and staff forecast gaps for survey variables reported as levels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, ERROR_HORIZON, FORECAST_HORIZONS
from macroloom.functions.dates import (
    compact_date,
    quarter_number,
    quarter_number_from_date,
)
from macroloom.functions.nested import record
from macroloom.functions.numbers import exceeds_tolerance, finite
from macroloom.functions.series import value_at_period_offset
from macroloom.functions.sql import all_not_null, apply_to_columns, alias_expressions
from macroloom.operators.partitioning import skew_join, repartition_small_input
from macroloom.operators.percentiles import Measure, compute_percentile_bands
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import (
    with_columns,
    derive_and_unpivot,
    pivot,
    unpivot,
    union_all,
)
from macroloom.plans.revisions.responses import CELL_FIELDS, QUARTER_KEYS
from macroloom.plans.revisions.term_structure import with_percent_revised
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

# Forecast variable -> corresponding staff forecast sheet.
LEVEL_VARIABLES = {"pgdp": "gPGDP", "unemp": "UNEMP"}
LEVEL_COLUMNS = tuple(
    f"{variable}_{h}" for variable in LEVEL_VARIABLES for h in FORECAST_HORIZONS
)
NOWCAST_COLUMNS = tuple(f"{variable}_0" for variable in LEVEL_VARIABLES)
NEXT_QUARTER_LEVELS = tuple(f"{variable}_1" for variable in LEVEL_VARIABLES)
LONG_RUN_LEVEL = "pgdp_10y"

REVISION_TOLERANCE = 0.05

FORECASTER_KEYS = ("economy_id", "forecaster_id")
ANSWER_KEYS = (*FORECASTER_KEYS, "survey_year", "survey_quarter")
ECONOMY_QUARTER = (*ECONOMY_KEY, "quarter_no")

_REPORT_YEAR = "survey_year + int(survey_quarter = 4)"
_REPORT_QUARTER = "survey_quarter % 4 + 1"


def get_latest_answers(
    responses: DataFrame,
    level_columns: Iterable[str] = (*LEVEL_COLUMNS, LONG_RUN_LEVEL),
) -> DataFrame:
    """Deduplicate to the row with the highest response id per forecaster and quarter, and add ``quarter_no``."""
    has_valid_keys = "forecaster_id IS NOT NULL AND survey_year IS NOT NULL AND survey_quarter BETWEEN 1 AND 4"
    valid_responses = repartition_small_input(
        responses.where(has_valid_keys), FORECASTER_KEYS
    )
    answers = keep_last(
        valid_responses,
        ANSWER_KEYS,
        "response_id",
        {"response_id": "response_id", **apply_to_columns(finite, level_columns)},
    )
    return with_columns(
        answers, {"quarter_no": quarter_number("survey_year", "survey_quarter")}
    )


def _build_comparison(
    current_level: str, previous_level: str, quarters: int = 1
) -> dict[str, str]:
    return {
        "forecast": current_level,
        "previous": value_at_period_offset(
            previous_level, -quarters, FORECASTER_KEYS, "quarter_no"
        ),
    }


# Pair each level with the same forecaster's previous forecast for that target period; values are never carried across
# a missing quarter. Horizon H was horizon H+1 one quarter earlier. The ten-year forecast is only collected in Q1.
_COMPARISONS = {
    **{
        (variable, f"h{h}"): _build_comparison(f"{variable}_{h}", f"{variable}_{h + 1}")
        for variable in LEVEL_VARIABLES
        for h in FORECAST_HORIZONS[:-1]
    },
    ("pgdp", "10Y"): _build_comparison(
        f"if(survey_quarter = 1, {LONG_RUN_LEVEL}, NULL)", LONG_RUN_LEVEL, quarters=4
    ),
}
REVISIONS = {
    cell: f"{pair['forecast']} - {pair['previous']}"
    for cell, pair in _COMPARISONS.items()
}
NOWCAST_ERRORS = {
    variable: f"{variable}.value - {variable}_0" for variable in LEVEL_VARIABLES
}


def compute_level_revisions(answers: DataFrame) -> DataFrame:
    """Compute each forecast's change from the forecaster's previous forecast for the same target period."""
    complete_pairs = derive_and_unpivot(
        answers, ANSWER_KEYS, CELL_FIELDS, _COMPARISONS
    ).where(all_not_null(["forecast", "previous"]))
    return with_columns(complete_pairs, {"revision": "forecast - previous"})


def get_first_releases(side_series: DataFrame) -> DataFrame:
    """Return each variable's first release per economy and quarter, as a struct of ``released_on`` and ``value``."""
    observations = with_columns(
        side_series,
        {
            "quarter_no": quarter_number_from_date("obs_date"),
            "value": finite("obs_value"),
        },
    )
    releases = observations.where(all_not_null(["obs_date", "released_on", "value"]))
    # Break release date ties by the highest line_id, since the later row is a correction.
    first_release_expr = (
        "min_by(struct(released_on, value), struct(released_on, ~line_id))"
    )
    return pivot(
        releases,
        ECONOMY_QUARTER,
        "series",
        {variable: variable for variable in LEVEL_VARIABLES},
        first_release_expr,
    )


def with_first_releases(answers: DataFrame, side_series: DataFrame) -> DataFrame:
    """Inner join the answers to :func:`get_first_releases` on economy and survey quarter."""
    return skew_join(answers, get_first_releases(side_series), ECONOMY_QUARTER, "inner")


def compute_nowcast_errors(answers: DataFrame, side_series: DataFrame) -> DataFrame:
    """Compute each nowcast's error against its quarter's first release, reported in the following quarter."""
    comparison_columns = {
        variable: {
            "released_on": f"{variable}.released_on",
            "nowcast": nowcast,
            "first_release": f"{variable}.value",
        }
        for variable, nowcast in zip(LEVEL_VARIABLES, NOWCAST_COLUMNS)
    }
    comparisons = unpivot(
        with_first_releases(answers, side_series),
        ANSWER_KEYS,
        ["variable"],
        comparison_columns,
    )
    return comparisons.where(all_not_null(["nowcast", "first_release"])).selectExpr(
        *ANSWER_KEYS,
        "variable",
        f"{_REPORT_YEAR} AS report_year",
        f"{_REPORT_QUARTER} AS report_quarter",
        "released_on",
        "nowcast",
        "first_release",
        "first_release - nowcast AS error",
    )


def compute_staff_forecast_gaps(
    answers: DataFrame, staff_forecasts: DataFrame
) -> DataFrame:
    """Compute the staff forecast minus each survey forecast, using the latest staff edition in the same quarter."""
    editions = with_columns(
        staff_forecasts, {"edition_date": compact_date("gbdate")}
    ).where("edition_date IS NOT NULL")
    forecast_struct = record(
        {
            "edition_date": "edition_date",
            **apply_to_columns(finite, (f"f{h}" for h in FORECAST_HORIZONS)),
        }
    )
    latest_editions = pivot(
        with_columns(
            editions, {"quarter_no": quarter_number_from_date("edition_date")}
        ),
        ECONOMY_QUARTER,
        "sheet",
        LEVEL_VARIABLES,
        f"max_by({forecast_struct}, struct(edition_date, line_id))",
    )
    comparison_columns = {
        (name, h): {
            "edition_date": f"{name}.edition_date",
            "staff": f"{name}.f{h}",
            "survey": f"{name}_{h}",
        }
        for name in LEVEL_VARIABLES
        for h in FORECAST_HORIZONS
    }
    comparisons = unpivot(
        skew_join(answers, latest_editions, ECONOMY_QUARTER, "inner"),
        ANSWER_KEYS,
        ["variable", "h"],
        comparison_columns,
    )
    return with_columns(
        comparisons.where(all_not_null(["staff", "survey"])), {"gap": "staff - survey"}
    )


def build_level_term_structure(answers: DataFrame, side_series: DataFrame) -> DataFrame:
    """Build the term structure of the derived revisions, assigning nowcast errors to their reporting quarter."""
    error_exprs = {
        (variable, ERROR_HORIZON): expr for variable, expr in NOWCAST_ERRORS.items()
    }
    column_by_cell = {
        cell: f"change_{index}" for index, cell in enumerate([*REVISIONS, *error_exprs])
    }
    revisions = answers.selectExpr(
        *QUARTER_KEYS,
        *alias_expressions(
            {column_by_cell[cell]: expr for cell, expr in REVISIONS.items()}
        ),
    )
    errors = with_first_releases(answers, side_series).selectExpr(
        *ECONOMY_KEY,
        f"{_REPORT_YEAR} AS survey_year",
        f"{_REPORT_QUARTER} AS survey_quarter",
        *alias_expressions(
            {column_by_cell[cell]: expr for cell, expr in error_exprs.items()}
        ),
    )
    measures = {
        cell: Measure(column, exceeds_tolerance(column, REVISION_TOLERANCE))
        for cell, column in column_by_cell.items()
    }
    bands = compute_percentile_bands(
        union_all(revisions, errors), QUARTER_KEYS, CELL_FIELDS, measures
    )
    return with_percent_revised(bands.where("total > 0"))


@job
def forecaster_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each forecaster's revisions for the same target period from successive forecast levels."""
    return compute_level_revisions(
        get_latest_answers(read_table(spark, data_dir, "survey_responses"))
    )


@job
def nowcast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's nowcast error against the first official release for that quarter."""
    responses, side_series = read_tables(
        spark, data_dir, "survey_responses", "side_series"
    )
    return compute_nowcast_errors(
        get_latest_answers(responses, NOWCAST_COLUMNS), side_series
    )


@job
def staff_survey_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the staff forecast and each survey forecast, by quarter, variable and horizon."""
    responses, staff_forecasts = read_tables(
        spark, data_dir, "survey_responses", "staff_forecasts"
    )
    return compute_staff_forecast_gaps(
        get_latest_answers(responses, LEVEL_COLUMNS), staff_forecasts
    )


@job
def level_revision_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision term structure for variables that have no precomputed revisions."""
    responses, side_series = read_tables(
        spark, data_dir, "survey_responses", "side_series"
    )
    return build_level_term_structure(get_latest_answers(responses), side_series)
