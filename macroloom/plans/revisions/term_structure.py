"""Revision term structures: the share of forecasters who revised and the dispersion of revisions, by horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    CPI,
    ECONOMY_KEY,
    ERROR_HORIZON,
    GDP,
    REVISION_VARIABLES,
    RevisionVariable,
)
from macroloom.functions.numbers import exceeds_tolerance, rounded_percent
from macroloom.operators.partitioning import skew_join, repartition_small_input
from macroloom.operators.percentiles import (
    BAND_PERCENTILES,
    Measure,
    compute_percentile_bands,
)
from macroloom.operators.reshape import aggregate
from macroloom.plans.revisions.responses import (
    CELL_FIELDS,
    QUARTER_KEYS,
    filter_dated_responses,
    get_revision_cells,
    cast_responses,
)
from macroloom.registry import job
from macroloom.sources.tables import read_table


def build_term_structure(
    responses: DataFrame,
    variables: Sequence[RevisionVariable] = REVISION_VARIABLES,
    revisers_only: bool = True,
    include_error: bool = False,
) -> DataFrame:
    """Return one row per economy, quarter, variable and horizon, including groups with no answers.

    Responses are not deduplicated. ``total`` counts the numeric cells, ``n`` counts the revisions among them and
    ``pct_revised`` is their share. The percentile band covers only the revisions, or all cells if ``revisers_only`` is
    false. ``include_error`` adds the previous quarter's forecast error as a horizon.
    """
    measures = {
        cell: Measure(column, exceeds_tolerance(column, tolerance))
        for cell, (column, tolerance) in get_revision_cells(variables).items()
        if include_error or cell.horizon != ERROR_HORIZON
    }
    typed = cast_responses(
        repartition_small_input(filter_dated_responses(responses), QUARTER_KEYS)
    )
    return with_percent_revised(
        compute_percentile_bands(
            typed, QUARTER_KEYS, CELL_FIELDS, measures, revisers_only
        )
    )


def with_percent_revised(bands: DataFrame) -> DataFrame:
    """Add ``pct_revised`` to the percentile bands and select the term structure columns."""
    return bands.selectExpr(
        *QUARTER_KEYS,
        *CELL_FIELDS,
        "total",
        "n",
        f"{rounded_percent('n', 'total')} AS pct_revised",
        *BAND_PERCENTILES,
    )


def filter_latest_quarter(responses: DataFrame) -> DataFrame:
    """Keep the responses for each economy's latest survey quarter, regardless of when they were received."""
    dated = filter_dated_responses(responses)
    latest_quarters = aggregate(
        dated, ECONOMY_KEY, {"newest": "max(struct(survey_year, survey_quarter))"}
    )
    return skew_join(
        dated,
        latest_quarters.selectExpr(*ECONOMY_KEY, "newest.*"),
        QUARTER_KEYS,
        "left_semi",
    )


@job
def cpi_revision_term_structure(
    spark: SparkSession,
    data_dir: str,
    revisers_only: bool = True,
    include_error: bool = False,
) -> DataFrame:
    """Compute the share and dispersion of CPI forecast revisions, by survey quarter and horizon."""
    responses = read_table(spark, data_dir, "survey_responses")
    return build_term_structure(responses, [CPI], revisers_only, include_error).drop(
        "variable"
    )


@job
def gdp_revision_term_structure(
    spark: SparkSession,
    data_dir: str,
    revisers_only: bool = True,
    include_error: bool = False,
) -> DataFrame:
    """Compute the share and dispersion of GDP forecast revisions beyond 0.05 points, by survey quarter and horizon."""
    responses = read_table(spark, data_dir, "survey_responses")
    return build_term_structure(responses, [GDP], revisers_only, include_error).drop(
        "variable"
    )


@job
def revision_bands_all_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revision bands that include unchanged forecasts, with the previous quarter's error as an extra horizon."""
    responses = read_table(spark, data_dir, "survey_responses")
    return build_term_structure(
        responses, revisers_only=False, include_error=True
    ).drop("n")


@job
def latest_quarter_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPI and GDP term structures for each economy's latest survey quarter, the default report view."""
    return build_term_structure(
        filter_latest_quarter(read_table(spark, data_dir, "survey_responses"))
    )
