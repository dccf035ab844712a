"""Grouped principal component analysis (PCA).

Spark aggregates each group to its means and covariances, and only that small matrix is passed to NumPy. The fitted
model is a DataFrame with one row per group; join it back to compute scores with a column expression. Each step can
propagate ``flags``: boolean columns that are OR-aggregated over all rows of the group, including rows not in the fit.
"""

from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import all_not_null, alias_expressions, over
from macroloom.operators.matrices import to_arrow, to_numpy
from macroloom.operators.reshape import aggregate, unpivot

# Row and column index of a cell in the upper triangle of a covariance matrix.
_COVARIANCE_CELL_KEYS = ("cell_row", "cell_column")

_MODEL_SCHEMA = (
    "center array<double>, sd array<double>, scale array<double>, "
    "variances array<double>, loadings array<array<double>>"
)


def compute_moments(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    fit: str = "true",
    flags: Collection[str] = (),
) -> DataFrame:
    """Compute means and covariances over the ``n`` complete rows that satisfy the ``fit`` predicate.

    Returns one row per group and covariance matrix cell. Groups with no matching rows are kept, with ``n`` set to 0.
    """
    in_fit = f"{fit} AND {all_not_null(columns)}"
    masked_df = df.selectExpr(
        *by,
        *flags,
        *alias_expressions({name: f"if({in_fit}, {name}, NULL)" for name in columns}),
    )
    cells = {
        (i, j): {"x": x, "y": y}
        for (i, x), (j, y) in combinations_with_replacement(enumerate(columns), 2)
    }
    agg_exprs = {
        "n": "count(x)",
        "x_mean": "avg(x)",
        "y_mean": "avg(y)",
        "covariance": "covar_pop(x, y)",
        "x_low": "min(x)",
        "x_high": "max(x)",
    }
    return aggregate(
        unpivot(masked_df, [*by, *flags], _COVARIANCE_CELL_KEYS, cells),
        [*by, *_COVARIANCE_CELL_KEYS],
        agg_exprs | _bool_or_aggregates(flags),
    )


def pool_moments(
    moments_df: DataFrame,
    by: Sequence[str],
    order_by: str,
    frame: str,
    flags: Collection[str] = (),
) -> DataFrame:
    """Pool the output of :func:`compute_moments` over a window frame of subgroups, ordered by ``order_by``.

    Means are shifted by those of the group's first subgroup to avoid catastrophic cancellation.
    """
    group_window = over(
        [*by, *_COVARIANCE_CELL_KEYS],
        order_by,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    origins = {
        f"{axis}_origin": f"first({axis}_mean, true) {group_window}" for axis in "xy"
    }
    window = over([*by, *_COVARIANCE_CELL_KEYS], order_by, frame)
    x_shift = "(x_mean - x_origin)"
    y_shift = "(y_mean - y_origin)"

    def weighted_avg(expr: str) -> str:
        return f"try_divide(sum(n * {expr}) {window}, sum(n) {window})"

    pooled_exprs = {
        "n": f"coalesce(sum(n) {window}, 0)",
        "x_mean": f"x_origin + {weighted_avg(x_shift)}",
        "y_mean": f"y_origin + {weighted_avg(y_shift)}",
        "covariance": f"{weighted_avg(f'(covariance + {x_shift} * {y_shift})')} - {weighted_avg(x_shift)} * {weighted_avg(y_shift)}",
        "x_low": f"min(x_low) {window}",
        "x_high": f"max(x_high) {window}",
        "is_last_part": f"lead({order_by}) {over([*by, *_COVARIANCE_CELL_KEYS], order_by)} IS NULL",
    }
    # Partition by the group keys only, so the aggregation that collects cells into a matrix can reuse the shuffle.
    with_origins_df = moments_df.repartition(*by).selectExpr(
        "*", *alias_expressions(origins)
    )
    return with_origins_df.selectExpr(
        *by,
        order_by,
        *_COVARIANCE_CELL_KEYS,
        *alias_expressions(pooled_exprs | _bool_or_aggregates(flags, window)),
    )


def fit_principal_components(
    moments_df: DataFrame,
    by: Sequence[str],
    num_features: int,
    standardize: bool,
    flags: Collection[str] = (),
) -> DataFrame:
    """Fit PCA from the output of :func:`compute_moments`. Returns one model row per group, with sample size ``n``.

    ``center`` and ``sd`` have one entry per feature, and ``sd`` is exactly 0 for a constant feature. ``scale`` is the
    divisor for the centered features: ``sd`` (1 if constant) with ``standardize``, otherwise 1. ``variances`` are the
    eigenvalues in descending order, and ``loadings`` are the corresponding unit eigenvectors, with arbitrary sign.
    """
    row_idx, col_idx = np.triu_indices(num_features)

    @F.arrow_udf(_MODEL_SCHEMA)
    def decompose(
        means: pa.Array, covariances: pa.Array, is_varying: pa.Array
    ) -> pa.Array:
        matrix = np.zeros((len(means), num_features, num_features))
        matrix[:, row_idx, col_idx] = np.nan_to_num(
            to_numpy(covariances), posinf=0.0, neginf=0.0
        )
        sd = (
            np.sqrt(np.diagonal(matrix, axis1=1, axis2=2).clip(min=0.0))
            * to_numpy(is_varying)[:, row_idx == col_idx]
        )
        scale = np.where(standardize & (sd > 0), sd, 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            matrix / scale[:, :, None] / scale[:, None, :], UPLO="U"
        )
        model = {
            "center": to_numpy(means)[:, row_idx == col_idx],
            "sd": sd,
            "scale": scale,
            "variances": eigenvalues[:, ::-1].clip(min=0.0),
            "loadings": eigenvectors.transpose(0, 2, 1)[:, ::-1],
        }
        return pa.StructArray.from_arrays(
            [to_arrow(values) for values in model.values()], list(model)
        )

    cell = f"struct({', '.join(_COVARIANCE_CELL_KEYS)}, x_mean, covariance, (x_low < x_high) IS TRUE AS varies)"
    matrices_df = aggregate(
        moments_df,
        by,
        {
            "n": "max(n)",
            "cells": f"sort_array(collect_list({cell}))",
            **_bool_or_aggregates(flags),
        },
    )
    models_df = matrices_df.withColumn(
        "model", decompose("cells.x_mean", "cells.covariance", "cells.varies")
    )
    return models_df.selectExpr(*by, "n", "model.*", *flags)


def component_score(columns: Sequence[str], loading: str) -> str:
    """Return SQL for a row's score on one loading vector of the joined model. The score is null if any input is."""
    terms = (
        f"({name} - center[{i}]) / scale[{i}] * {loading}[{i}]"
        for i, name in enumerate(columns)
    )
    return "(" + " + ".join(terms) + ")"


def orient_loading(loading: str, positive_indices: Sequence[int]) -> str:
    """Return SQL that flips the loading vector's sign if its entries at ``positive_indices`` have a negative sum."""
    total = " + ".join(f"{loading}[{i}]" for i in positive_indices)
    return f"if({total} < 0, transform({loading}, entry -> -entry), {loading})"


def _bool_or_aggregates(flags: Collection[str], window: str = "") -> dict[str, str]:
    return {name: f"bool_or({name}) {window}" for name in flags}
