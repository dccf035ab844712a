"""Load per-economy folders of CSV files, which have no economy or line id columns.

A table is read from ``<economy>/<table>.csv`` or from any file under ``<economy>/table=<table>/``. The ``<economy>``
folder is named after the economy id, e.g. ``7`` or ``economy_id=7``. The input folder either contains these folders or
is a single economy folder itself, in which case its name doesn't have to be an economy id.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, DEFAULT_ECONOMY_ID
from macroloom.functions.dates import parse_date
from macroloom.functions.nested import sparse_map
from macroloom.functions.numbers import parse_number
from macroloom.functions.sql import literal, alias_expressions
from macroloom.operators.partitioning import Materialize, scratch_tables
from macroloom.operators.reshape import with_columns, union_all
from macroloom.plans.intake.records import MALFORMED_RECORDS, malformed_records
from macroloom.registry import job
from macroloom.session import run_concurrently
from macroloom.sources.csv_records import RECORD_METADATA_SCHEMA, read_csv_records
from macroloom.sources.files import column_defaults, cast_to_schema, cast_date_columns
from macroloom.sources.filesystem import Location
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.strictness import DATE_COLUMN_RULES, checked_strictly, is_strict
from macroloom.sources.tables import SCHEMAS, MissingInputError, empty_table

TABLES = {
    name: Table(f"{name}.parquet")
    for name in ("prepared_events", "raw_events", "macro_months")
}


def read_economy_files(
    spark: SparkSession, data_dir: str, table: str, store: Materialize
) -> DataFrame:
    """Read one table's records for all economies, parsing each file with its own header. Dates remain strings.

    ``line_id`` follows record order. Raises ``ValueError`` if a file lacks its date column or is in a folder whose
    name should be an economy id but isn't.
    """
    root_paths = _patterns(spark, data_dir, table)
    nested_paths = _patterns(spark, f"{data_dir}/*", table)
    if not root_paths and not nested_paths:
        return empty_table(spark, f"{RECORD_METADATA_SCHEMA}, {SCHEMAS[table]}")
    headers, records = read_csv_records(
        spark, root_paths or nested_paths, column_defaults(SCHEMAS[table]), store
    )
    economy_id_regex = literal(
        rf"/(?:economy_id=)?(-?\d+)/(?:{table}\.csv|table={table})(?:/[^/]+)?$"
    )
    economy_id_expr = f"coalesce(try_cast(regexp_extract(file_path, {economy_id_regex}) AS bigint), {DEFAULT_ECONOMY_ID if root_paths else 'NULL'})"
    if file_without_economy := headers.where(f"{economy_id_expr} IS NULL").first():
        raise ValueError(
            f"The folder of {file_without_economy.file_path} is not named by an economy's id."
        )
    if file_without_date := headers.where(
        f"NOT array_contains(names, {literal(DATE_COLUMN_RULES[table].column)})"
    ).first():
        raise ValueError(
            f"{file_without_date.file_path} lacks the column {DATE_COLUMN_RULES[table].column}."
        )
    return with_columns(
        cast_to_schema(records, SCHEMAS[table]),
        {"line_id": "line_no", "economy_id": economy_id_expr},
    )


def normalize_loaded_table(table: str, df: DataFrame) -> DataFrame:
    """Convert a loaded table to the schema shared by all three: each row's date and a map of its finite numbers."""
    dtypes = dict(df.dtypes)
    date_column = DATE_COLUMN_RULES[table].column
    measure_columns = (
        name
        for name in dtypes
        if name not in ("line_id", *ECONOMY_KEY, "record_no", date_column)
    )
    numeric_exprs = {
        name: parse_number(name) if dtypes[name] == "string" else f"double({name})"
        for name in measure_columns
    }
    columns = {
        "obs_date": (
            parse_date(date_column) if dtypes[date_column] == "string" else date_column
        ),
        "cells": sparse_map(numeric_exprs),
    }
    return df.selectExpr(
        *ECONOMY_KEY,
        f"{literal(table)} AS source",
        "record_no",
        *alias_expressions(columns),
    )


@job
def economy_folders_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load per-economy CSV folders into an output folder that downstream jobs can use as input.

    Malformed records are loaded up to the last header column and also listed in the ``malformed_records`` table.
    """
    if not any(
        _patterns(spark, folder, table)
        for folder in (data_dir, f"{data_dir}/*")
        for table in TABLES
    ):
        raise MissingInputError(f"{data_dir} holds no CSV file of {', '.join(TABLES)}.")
    output = OutputFolder(spark, output_dir)
    with scratch_tables(spark) as materialize, output.new_version() as version:
        loaded_dfs = run_concurrently(
            spark,
            *(
                partial(read_economy_files, spark, data_dir, name, materialize)
                for name in TABLES
            ),
        )
        if is_strict(spark):
            loaded_dfs = list(map(checked_strictly, loaded_dfs, TABLES))
        typed_dfs = (
            cast_date_columns(df, f"{SCHEMAS[name]}, record_no bigint")
            for name, df in zip(TABLES, loaded_dfs)
        )
        malformed_df = union_all(*map(malformed_records, loaded_dfs))
        version.replace_all(
            {**dict(zip(TABLES.values(), typed_dfs)), MALFORMED_RECORDS: malformed_df}
        )
        for table in TABLES.values():
            version.fix_path(table)
    return union_all(
        *(
            normalize_loaded_table(name, output.read(table))
            for name, table in TABLES.items()
        )
    )


def _patterns(spark: SparkSession, folder: str, table: str) -> list[str]:
    candidate_paths = (f"{folder}/{table}.csv", f"{folder}/table={table}")
    return [path for path in candidate_paths if Location(spark, path).has_matches()]
