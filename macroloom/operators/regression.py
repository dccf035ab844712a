"""Per-group least squares with heteroskedasticity-robust HC1 standard errors (MacKinnon and White 1985).

No regularization is applied: collinear controls don't affect the results, and unidentified coefficients are null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from macroloom.functions.nested import record
from macroloom.functions.sql import all_not_null, literal, alias_expressions
from macroloom.operators.least_squares import FIT_SCHEMA, fit_samples, orthonormal_basis
from macroloom.operators.matrices import ColumnArrays, map_series
from macroloom.operators.partitioning import skew_join
from macroloom.operators.reshape import LabelledColumns, aggregate, unpivot

INTERCEPT = "1D"


def fit_simple_regressions(
    df: DataFrame, by: Sequence[str], labels: Sequence[str], pairs: LabelledColumns
) -> DataFrame:
    """Regress ``y`` on an intercept and ``x`` in groups of any size, using two passes of built-in aggregates.

    ``pairs`` maps each regression's ``labels`` values to its ``x`` and ``y`` expressions. Returns one row per group and
    regression with at least one non-null pair: ``n``, ``alpha``, ``beta``, ``se``, ``r2``, plus ``x_range`` and
    ``y_range`` so that callers can detect degenerate fits. Rows are unpivoted only after the join between the two
    passes, and feed directly into partial aggregation.
    """
    is_complete = all_not_null(["x", "y"])
    fit_stats = {
        "n": "count(1)",
        "x_mean": "avg(x)",
        "y_mean": "avg(y)",
        "x_variance": "var_pop(x)",
        "y_variance": "var_pop(y)",
        "x_range": "max(x) - min(x)",
        "y_range": "max(y) - min(y)",
        "beta": "try_divide(covar_pop(x, y), var_pop(x))",
    }
    pairs_df = unpivot(df, by, ["pair_no"], dict(enumerate(pairs.values()))).where(
        is_complete
    )
    fits_df = aggregate(pairs_df, [*by, "pair_no"], {"line": record(fit_stats)})
    group_fits_df = aggregate(
        fits_df, by, {"lines": "map_from_entries(collect_list(struct(pair_no, line)))"}
    )

    pairs_with_fits = {
        label: {**pairs[label], "line": f"try_element_at(lines, {pair_no})"}
        for pair_no, label in enumerate(pairs)
    }
    fitted_df = unpivot(
        skew_join(df, group_fits_df, by, "inner"), by, labels, pairs_with_fits
    ).where(is_complete)
    score = "((x - x_mean) * (y - y_mean - beta * (x - x_mean)))"
    score_aggs = {
        "score_squares": f"sum({score} * {score})",
        **{name: f"first({name})" for name in fit_stats},
    }
    return aggregate(
        fitted_df.select("*", "line.*"), [*by, *labels], score_aggs
    ).selectExpr(
        *by,
        *labels,
        "n",
        "y_mean - beta * x_mean AS alpha",
        "beta",
        "try_divide(sqrt(score_squares * try_divide(n, n - 2)), n * x_variance) AS se",
        "try_divide(least(beta * beta * x_variance, y_variance), y_variance) AS r2",
        "x_range",
        "y_range",
    )


def fit_series(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    responses: str,
    regressors: str,
    controls: str,
    samples: str = "array(true)",
) -> DataFrame:
    """Fit multiple related regressions on each series. ``df`` has one row per series and period.

    The last four arguments are array expressions. Each of the ``responses`` is regressed on all ``regressors`` and
    ``controls`` (add ``INTERCEPT`` to either), once per flag in ``samples``, using the flagged rows with no missing
    values. Returns one row per series, ``sample_no``, ``response_no`` and ``regressor_no`` with at least one such row:

    - ``n`` is the number of observations, and ``k`` is the combined rank of the regressors and controls;
    - ``beta`` and ``se`` describe the regressor, and ``r2`` the whole model;
    - ``regressor_sd`` is its standard deviation, ``regressor_rss`` its residual sum of squares on all other columns.

    All statistics except ``n`` are null unless ``n`` exceeds ``k`` and no regressor is collinear with other columns.
    """
    design_exprs = {
        "responses": responses,
        "regressors": regressors,
        "controls": controls,
        "samples": samples,
    }

    def fit(series: ColumnArrays) -> Iterator[ColumnArrays]:
        return fit_samples(**{name: series[name] for name in design_exprs})

    return map_series(
        df.selectExpr(*by, period, *alias_expressions(design_exprs)),
        by,
        period,
        fit,
        FIT_SCHEMA,
    )


def with_fitted_values(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    response: str,
    regressors: str | Sequence[str],
) -> DataFrame:
    """Add the least-squares prediction of ``response`` from the array ``regressors``, fitted per series.

    ``df`` has one row per series and period, and only simple column types. ``n_fit`` counts the series' complete rows,
    ``k_fit`` is the rank of the regressors over those rows, and ``predicted`` is null for incomplete rows.

    If ``response`` is an array, each element is fitted on its own complete rows and the three outputs are also arrays.
    This avoids duplicating the regressors per response. ``regressors`` may then list one array expression per element;
    elements with the same expression share one design matrix.
    """
    passthrough_fields = [field for field in df.schema if field.name not in by]
    is_array = isinstance(df.schema[response].dataType, ArrayType)
    regressor_exprs = [regressors] if isinstance(regressors, str) else list(regressors)
    design_cols = {
        expr: f"regressors_{i}" for i, expr in enumerate(dict.fromkeys(regressor_exprs))
    }

    def predict(series: ColumnArrays) -> Iterator[ColumnArrays]:
        responses = series[response] if is_array else series[response][:, None]
        complete_masks = {
            name: np.isfinite(series[name]).all(axis=1) for name in design_cols.values()
        }
        predicted, (n_fit, k_fit) = np.full(responses.shape, np.nan), np.zeros(
            (2, *responses.shape), int
        )
        basis_cache = {}
        for response_no, expr in zip(range(responses.shape[1]), cycle(regressor_exprs)):
            name = design_cols[expr]
            row_mask = np.isfinite(responses[:, response_no]) & complete_masks[name]
            if (name, row_mask.tobytes()) not in basis_cache:
                basis_cache[name, row_mask.tobytes()] = orthonormal_basis(
                    series[name][row_mask]
                )
            basis = basis_cache[name, row_mask.tobytes()]
            predicted[row_mask, response_no] = basis @ (
                basis.T @ responses[row_mask, response_no]
            )
            n_fit[:, response_no], k_fit[:, response_no] = basis.shape
        fits = {"n_fit": n_fit, "k_fit": k_fit, "predicted": predicted}
        yield {
            **series,
            **{
                name: values.reshape(series[response].shape)
                for name, values in fits.items()
            },
        }

    result_types = {"n_fit": "bigint", "k_fit": "int", "predicted": "double"}
    schema = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_fields
    ]
    schema += (
        f"{name} array<{data_type}>" if is_array else f"{name} {data_type}"
        for name, data_type in result_types.items()
    )
    design_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in design_cols.items())
    )
    return map_series(design_df, by, period, predict, ", ".join(schema))


def confidence_band(confidence: float) -> dict[str, str]:
    """Return expressions for the bounds ``lo`` and ``hi`` of a normal confidence interval around ``beta``."""
    critical_value = literal(NormalDist().inv_cdf(0.5 + confidence / 2))
    return {
        "lo": f"beta - {critical_value} * se",
        "hi": f"beta + {critical_value} * se",
    }
