"""The fitted futures curve for each announcement date, and its first two principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY
from macroloom.functions.numbers import finite
from macroloom.functions.sql import all_not_null, literal, alias_expressions
from macroloom.operators.components import (
    component_score,
    compute_moments,
    orient_loading,
    fit_principal_components,
)
from macroloom.operators.reshape import with_columns, pivot, unpivot
from macroloom.registry import job
from macroloom.sources.tables import read_table

# Column name -> horizon label for the eight curve points.
CURVE_POINTS = {
    label.lower(): label
    for label in ("FF2", "ED2", "ED3", "ED4", "ED5", "ED6", "ED7", "ED8")
}
FACTORS = ("gss_pc1", "gss_pc2")

# The supplier scales each curve so that its anchor contract equals this value.
ANCHOR_VALUE = 12.5
MIN_CURVES = 4

CURVE_DAY_KEYS = (*ECONOMY_KEY, "curve_date")


def pivot_curves(points: DataFrame) -> DataFrame:
    """Pivot to one curve per economy and date, in raw units, keeping the first valid value for each point."""
    rescaled = with_columns(
        points, {"value": finite(f"(modified * source_ed2 / {literal(ANCHOR_VALUE)})")}
    )
    valid_points = rescaled.where(all_not_null(["curve_date", "value"]))
    curves = pivot(
        valid_points, CURVE_DAY_KEYS, "horizon", CURVE_POINTS, "min_by(value, line_id)"
    )
    return with_columns(curves, {"complete": all_not_null(CURVE_POINTS)})


def fit_curve_model(curves: DataFrame) -> DataFrame:
    """Fit the first two principal components of each economy's complete curves, centered but not scaled.

    Signs are fixed for reproducibility: the first component increases with the longer contracts, and the second with
    the shortest.
    """
    moments = compute_moments(curves, ECONOMY_KEY, list(CURVE_POINTS)).where(
        f"n >= {MIN_CURVES}"
    )
    model = fit_principal_components(
        moments, ECONOMY_KEY, len(CURVE_POINTS), standardize=False
    )
    oriented_loadings = {
        "loading_1": orient_loading("loadings[0]", range(1, len(CURVE_POINTS))),
        "loading_2": orient_loading("loadings[1]", [0]),
    }
    return with_columns(model, oriented_loadings)


def compute_factor_scores(points: DataFrame) -> DataFrame:
    """Compute both factor scores for every complete curve, skipping economies without a fitted model."""
    curves = pivot_curves(points).where("complete")
    score_exprs = {
        factor: component_score(list(CURVE_POINTS), f"loading_{n}")
        for n, factor in enumerate(FACTORS, start=1)
    }
    return curves.join(fit_curve_model(curves), list(ECONOMY_KEY)).selectExpr(
        *CURVE_DAY_KEYS, *alias_expressions(score_exprs)
    )


def compute_factor_loadings(points: DataFrame) -> DataFrame:
    """Return the center and loadings per economy and curve point, with each factor's explained variance ratio."""
    exprs_by_horizon = {
        label: {
            name: f"{name}[{index}]" for name in ("center", "loading_1", "loading_2")
        }
        for index, label in enumerate(CURVE_POINTS.values())
    }
    total_variance = "aggregate(variances, 0D, (total, variance) -> total + variance)"
    variance_ratios = {
        f"share_{n + 1}": f"try_divide(variances[{n}], {total_variance})"
        for n in range(len(FACTORS))
    }
    loadings = unpivot(
        with_columns(fit_curve_model(pivot_curves(points)), variance_ratios),
        [*ECONOMY_KEY, "n", *variance_ratios],
        ["horizon"],
        exprs_by_horizon,
    )
    return loadings.select(
        *ECONOMY_KEY,
        "horizon",
        "n",
        "center",
        "loading_1",
        "loading_2",
        *variance_ratios,
    )


@job
def futures_curve_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fitted futures curve points to one eight-point curve per date, in raw units."""
    return pivot_curves(read_table(spark, data_dir, "futures_curve"))


@job
def curve_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first two principal components of each economy's futures curve, with deterministic signs."""
    return compute_factor_loadings(read_table(spark, data_dir, "futures_curve"))


@job
def curve_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete futures curve on its economy's two curve factors."""
    return compute_factor_scores(read_table(spark, data_dir, "futures_curve"))
