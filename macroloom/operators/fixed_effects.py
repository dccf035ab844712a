"""Exact two-way fixed-effects regression on unbalanced panels with any number of units.

Unit effects are removed by demeaning within each unit. This leaves an OLS regression on the period dummies and the
regressors, whose normal equations are a sum over units. Each task computes partial sums for its units, the sums are
merged by tree aggregation, and only one system per group is solved, with a size set by the number of periods. No
iteration is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.nested import double_array
from macroloom.functions.sql import all_not_null, alias_expressions, over
from macroloom.operators.matrices import to_numpy
from macroloom.operators.partitioning import partition_for_compute, salt_heavy_keys
from macroloom.operators.reshape import with_columns

# Number of partial sums merged by one task.
MERGE_FAN_IN = 256
UNITS_PER_BLOCK = 2048

# A regressor is collinear with the fixed effects and other regressors if partialling them out leaves less than this
# fraction of its sum of squares.
SPAN_TOLERANCE = 1e-12

_SUMS_SCHEMA = "slice_no int, n bigint, units bigint, periods array<int>, cross_products array<double>"


def fit_two_way_fixed_effects(
    df: DataFrame,
    by: Sequence[str],
    unit: str,
    period: str,
    response: str,
    regressors: Sequence[str],
) -> DataFrame:
    """Regress ``response`` on ``regressors`` with unit and period fixed effects, within each group.

    ``df`` must have one row per group, unit and integer period. Rows with null values are dropped. Returns one row per
    group with the counts ``n``, ``units`` and ``periods`` and the array ``beta``, which is null unless all
    coefficients are identified.
    """
    value_cols = [*regressors, response]
    salted_df = salt_heavy_keys(df.where(all_not_null(value_cols)), by, unit)
    salted_keys = [*by, "slice_no"]
    window = over([*salted_keys, unit])
    demeaned = double_array(
        f"if(min({v}) {window} < max({v}) {window}, {v} - avg({v}) {window}, 0D)"
        for v in value_cols
    )
    columns = {"unit": unit, "period": f"int({period})", "centered": demeaned}
    demeaned_df = partition_for_compute(salted_df, salted_keys).selectExpr(
        *salted_keys, *alias_expressions(columns)
    )

    def compute_partial_sums(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_NormalEquations.of_units(table).to_row(salted_keys, key)]
        )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            _NormalEquations.from_row(batch, row_idx)
            for batch in batches
            for row_idx in range(len(batch))
        )
        yield sum(partial_sums, next(partial_sums)).to_row(salted_keys, key)

    @F.arrow_udf("array<double>")
    def solve(cross_products: pa.Array) -> pa.Array:
        solutions = [
            _solve_normal_equations(to_numpy(matrix.values), len(value_cols))
            for matrix in cross_products
        ]
        return pa.array(solutions, pa.list_(pa.float64()))

    schema = (
        "".join(f"{key} {df.schema[key].dataType.simpleString()}, " for key in by)
        + _SUMS_SCHEMA
    )
    sums_df = demeaned_df.groupBy(*salted_keys).applyInArrow(
        compute_partial_sums, schema
    )
    for parent_slice in (f"int(slice_no div {MERGE_FAN_IN})", "0"):
        sums_df = (
            with_columns(sums_df, {"slice_no": parent_slice})
            .groupBy(*salted_keys)
            .applyInArrow(merge_partial_sums, schema)
        )
    solved_df = sums_df.withColumn("beta", solve("cross_products"))
    return solved_df.selectExpr(
        *by, "n", "units", "bigint(size(periods)) AS periods", "beta"
    )


class _NormalEquations:
    """Cross-products of the unit-demeaned period dummies, regressors and response, in that order."""

    def __init__(self, n: int, units: int, periods: np.ndarray, matrix: np.ndarray):
        self.n = n
        self.units = units
        self.periods = periods
        self.matrix = matrix

    @classmethod
    def of_units(cls, table: pa.Table) -> "_NormalEquations":
        """Compute the partial sums for one salt bucket, which must contain all rows of its units."""
        periods, period_idx = np.unique(to_numpy(table["period"]), return_inverse=True)
        _, unit_idx, unit_sizes = np.unique(
            to_numpy(table["unit"]), return_inverse=True, return_counts=True
        )
        demeaned = to_numpy(table["centered"])
        dummy_gram = np.diag(np.bincount(period_idx).astype(float))
        for start in range(0, len(unit_sizes), UNITS_PER_BLOCK):
            in_block = (unit_idx >= start) & (unit_idx < start + UNITS_PER_BLOCK)
            incidence = np.zeros(
                (min(UNITS_PER_BLOCK, len(unit_sizes) - start), len(periods))
            )
            incidence[unit_idx[in_block] - start, period_idx[in_block]] = (
                unit_sizes[unit_idx[in_block]] ** -0.5
            )
            dummy_gram -= incidence.T @ incidence
        totals = np.column_stack(
            [np.bincount(period_idx, column) for column in demeaned.T]
        )
        return cls(
            len(table),
            len(unit_sizes),
            periods,
            np.block([[dummy_gram, totals], [totals.T, demeaned.T @ demeaned]]),
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_idx: int) -> "_NormalEquations":
        periods, flat_matrix = (
            to_numpy(batch[name][row_idx].values)
            for name in ("periods", "cross_products")
        )
        return cls(
            batch["n"][row_idx].as_py(),
            batch["units"][row_idx].as_py(),
            periods,
            _to_square_matrix(flat_matrix),
        )

    def to_row(
        self, key_names: Sequence[str], key_values: Sequence[pa.Scalar]
    ) -> pa.RecordBatch:
        sums = {
            "n": self.n,
            "units": self.units,
            "periods": self.periods,
            "cross_products": self.matrix.ravel(),
        }
        key_arrays = {
            name: pa.repeat(value, 1) for name, value in zip(key_names, key_values)
        }
        return pa.record_batch(
            {**key_arrays, **{name: pa.array([value]) for name, value in sums.items()}}
        )

    def __add__(self, other: "_NormalEquations") -> "_NormalEquations":
        """Merge the partial sums of two sets of units, aligned on the union of their periods."""
        periods = np.union1d(self.periods, other.periods)
        size = len(periods) + len(self.matrix) - len(self.periods)
        matrix = np.zeros((size, size))
        for operand in (self, other):
            indices = np.concatenate(
                [
                    np.searchsorted(periods, operand.periods),
                    np.arange(len(periods), size),
                ]
            )
            matrix[np.ix_(indices, indices)] += operand.matrix
        return _NormalEquations(
            self.n + other.n, self.units + other.units, periods, matrix
        )


def _to_square_matrix(flat_matrix: np.ndarray) -> np.ndarray:
    return flat_matrix.reshape(int(len(flat_matrix) ** 0.5), -1)


def _solve_normal_equations(
    flat_matrix: np.ndarray, num_vars: int
) -> np.ndarray | None:
    """Partial out the period effects and solve for the coefficients, or return None if they are not identified.

    The last ``num_vars`` rows and columns of the matrix correspond to the regressors and the response.
    """
    matrix = _to_square_matrix(flat_matrix)
    dummy_gram = matrix[:-num_vars, :-num_vars]
    totals = matrix[:-num_vars, -num_vars:]
    gram = matrix[-num_vars:, -num_vars:]
    eigenvalues, eigenvectors = np.linalg.eigh(dummy_gram)
    # Each connected component of the panel contributes one zero eigenvalue.
    is_nonzero = eigenvalues > SPAN_TOLERANCE * max(eigenvalues[-1], 1.0)
    explained = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ).T @ totals
    within = gram - explained.T @ explained
    norms = np.sqrt(np.diag(gram)[:-1])
    if (
        not norms.all()
        or np.linalg.eigvalsh(within[:-1, :-1] / np.outer(norms, norms))[0]
        <= SPAN_TOLERANCE
    ):
        return None
    return np.linalg.solve(within[:-1, :-1], within[:-1, -1])
