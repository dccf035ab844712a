"""Approximate aggregates across years and economies, computed with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY
from macroloom.functions.numbers import exceeds_tolerance
from macroloom.functions.sql import all_not_null, literal, alias_expressions
from macroloom.operators.partitioning import repartition_small_input
from macroloom.operators.percentiles import BAND_PERCENTILES, MIN_BAND_VALUES
from macroloom.operators.reshape import aggregate, aggregate_and_unpivot, with_columns
from macroloom.plans.revisions.responses import (
    CELL_FIELDS,
    get_revision_cells,
    cast_responses,
)
from macroloom.registry import job
from macroloom.sources.tables import read_table

# KLL sketches of this size have a rank error of about 0.1 percent and use 100 KB each.
PERCENTILE_SKETCH_SIZE = 4096
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def estimate_yearly_revision_bands(responses: DataFrame) -> DataFrame:
    """Estimate yearly revision percentiles across all economies, for groups with at least two revisions."""
    aggregates = {}
    for cell, (column, tolerance) in get_revision_cells().items():
        revision_expr = f"if({exceeds_tolerance(column, tolerance)}, {column}, NULL)"
        aggregates[cell] = {
            "n": f"count({revision_expr})",
            "sketch": f"kll_sketch_agg_double({revision_expr}, {PERCENTILE_SKETCH_SIZE})",
        }
    typed = cast_responses(
        repartition_small_input(
            responses.where("survey_year IS NOT NULL"),
            ["survey_year", "survey_quarter"],
        )
    )
    yearly_sketches = aggregate_and_unpivot(
        typed, ["survey_year"], CELL_FIELDS, aggregates
    ).where(f"n >= {MIN_BAND_VALUES}")
    band_exprs = {
        name: f"kll_sketch_get_quantile_double(sketch, {literal(quantile)})"
        for name, quantile in BAND_PERCENTILES.items()
    }
    return yearly_sketches.selectExpr(
        "survey_year", *CELL_FIELDS, "n", *alias_expressions(band_exprs)
    )


def estimate_distinct_forecasters(responses: DataFrame) -> DataFrame:
    """Count responses and estimate distinct forecasters per economy and year. Period 'all' merges the yearly sketches."""
    yearly_sketches = aggregate(
        responses.where(all_not_null(["forecaster_id", "survey_year"])),
        [*ECONOMY_KEY, "survey_year"],
        {
            "responses": "count(1)",
            "sketch": f"hll_sketch_agg(forecaster_id, {DISTINCT_SKETCH_BITS})",
        },
    )
    return aggregate(
        with_columns(
            yearly_sketches, {"period": "explode(array(string(survey_year), 'all'))"}
        ),
        [*ECONOMY_KEY, "period"],
        {
            "responses": "sum(responses)",
            "forecasters": "hll_sketch_estimate(hll_union_agg(sketch))",
        },
    )


@job
def approx_revision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly revision percentiles, pooled over all economies."""
    return estimate_yearly_revision_bands(
        read_table(spark, data_dir, "survey_responses")
    )


@job
def approx_distinct_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's number of distinct forecasters, per year and over all years."""
    return estimate_distinct_forecasters(
        read_table(spark, data_dir, "survey_responses")
    )
