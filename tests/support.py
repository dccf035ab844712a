"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.cross_checks import cross_check_sql
from macroloom.operators.partitioning import HEAVY_KEY_ROWS_CONF
from macroloom.sources.filesystem import Location
from macroloom.sources.tables import SCHEMAS

ROUNDING_TOLERANCE = 1e-9

# Simulate large inputs: lower the skewed-key threshold and disable automatic broadcast joins.
LARGE_INPUT_SETTINGS = {
    HEAVY_KEY_ROWS_CONF: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark, values):
    """Override Spark session config values, restoring the originals on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(when=lambda: True, after=False):
    """Inject a failure just before (or ``after``) an output version is committed, and assert that it is raised."""
    create_text = Location.create_text

    def failing_create_text(location, text):
        if after or not when():
            create_text(location, text)
        if when():
            raise RuntimeError("stopped on purpose")

    with patch.object(Location, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def stop_at_rename(number):
    """Inject a failure in place of the rename at zero-based index ``number``, and assert that it is raised."""
    move_to = Location.move_to
    rename_counter = count()

    def failing_move_to(location, target):
        if next(rename_counter) == number:
            raise RuntimeError("stopped on purpose")
        move_to(location, target)

    with patch.object(Location, "move_to", failing_move_to), pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        yield


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, going through Arrow so that Spark has size statistics for it."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def add_rows(data_dir, table, rows):
    """Append rows to an input table as one Parquet file. Omitted columns are null; IDs default to 1, 2, ..."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows_with_ids = [
        {schema.names[0]: row_id, "economy_id": 1, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows_with_ids, schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return str(data_dir)


def write_files(directory, contents):
    """Write a mapping of relative path to text under ``directory``, without newline translation."""
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, "utf-8", newline="")
    return str(directory)


def collect_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


@cache
def table_rows(data_dir, table):
    """Read an input table as a list of dicts, sorted by its first column."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return rows.sort_by(rows.column_names[0]).to_pylist()


@cache
def cross_check(data_dir, name):
    """Run the named DuckDB cross-check query and return its rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return (
            connection.sql(cross_check_sql(name))
            .to_arrow_table()
            .to_pylist(maps_as_pydicts="strict")
        )


def assert_same_rows(result, expected, tolerance=ROUNDING_TOLERANCE):
    """Assert that a result matches the expected dicts in any order. Floats use ``tolerance``; NaN never equals null."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    actual = table.to_pylist(maps_as_pydicts="strict")
    assert len(actual) == len(expected)
    key_columns = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in key_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row.keys() == expected_row.keys()
            pairs = {
                name: (actual_row[name], expected_row[name]) for name in actual_row
            }
            mismatches = {
                name: pair
                for name, pair in pairs.items()
                if not _close(*pair, tolerance)
            }
            assert not mismatches, {name: actual_row[name] for name in key_columns}


def assert_stored(output, table, expected):
    """Assert that the files listed for an output table, read directly as Parquet, match the expected dicts."""
    assert_same_rows(
        output.spark.read.parquet(*output.paths(table)).select(*expected[0]), expected
    )


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
