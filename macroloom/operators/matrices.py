"""Arrow/NumPy conversions and a grouped map that applies a NumPy function to each series."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.operators.partitioning import partition_for_compute

ColumnArrays = Mapping[str, np.ndarray]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length lists. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    num_valid = len(column) - column.null_count
    flat_values = column.flatten().to_numpy(zero_copy_only=False)
    valid_rows = flat_values.reshape(
        num_valid, len(flat_values) // num_valid if num_valid else 1
    )
    if num_valid == len(column):
        return valid_rows
    matrix = np.full((len(column), valid_rows.shape[1]), np.nan)
    matrix[to_numpy(column.is_valid())] = valid_rows
    return matrix


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert an N-dimensional NumPy array to Arrow, inverting :func:`to_numpy`. NaN becomes null."""
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    num_rows, list_size, *inner_shape = values.shape
    offsets = pa.array(np.arange(num_rows + 1) * list_size, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.reshape(num_rows * list_size, *inner_shape))
    )


def map_series(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    func: Callable[[ColumnArrays], Iterable[ColumnArrays]],
    schema: str,
    partitioned: bool = False,
) -> DataFrame:
    """Apply ``func`` to each series, sorted by period, and return the group keys plus the ``schema`` rows it yields.

    ``df`` must have one row per series and period. The input to each call is then bounded by the number of periods
    (420 rows for 35 years of monthly data), regardless of how many raw records were aggregated into the series. For
    tables without that bound, use an operator that aggregates first, such as
    :func:`macroloom.operators.regression.fit_simple_regressions`.

    Set ``partitioned`` to avoid another shuffle if ``df`` is already partitioned by a subset of the keys.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    keys = list(by)
    result_cols = output_schema.names[len(by) :]

    def process_series(table: pa.Table) -> pa.Table:
        _, order = np.unique(to_numpy(table[period]), return_index=True)
        if len(order) < len(table):
            raise ValueError(
                f"A series has several rows for one {period}; reduce it to one row per period first."
            )
        batches = list(
            func(
                {
                    name: to_numpy(table[name])[order]
                    for name in table.column_names
                    if name not in keys
                }
            )
        )
        if not batches:
            return arrow_schema.empty_table()
        result_arrays = {
            name: to_arrow(np.concatenate([batch[name] for batch in batches]))
            for name in result_cols
        }
        key_arrays = {
            key: pa.repeat(table[key][0], len(result_arrays[result_cols[0]]))
            for key in keys
        }
        return pa.table({**key_arrays, **result_arrays}).cast(arrow_schema)

    partitioned_df = df if partitioned else partition_for_compute(df, by)
    return partitioned_df.groupBy(*by).applyInArrow(process_series, output_schema)
