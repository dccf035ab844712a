"""Readers for input tables delivered as CSV exports or Stata datasets.

These files have no record ids, but last-write-wins deduplication needs an ordering, so records are ordered by file name
and then by position within the file. Dates remain strings at this stage so that the raw values can be validated.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from macroloom.catalog import DEFAULT_ECONOMY_ID
from macroloom.functions.dates import parse_date
from macroloom.functions.numbers import parse_number
from macroloom.functions.sql import alias_expressions, quoted
from macroloom.operators.partitioning import (
    materialize,
    skew_join,
    with_exclusive_running_total,
)
from macroloom.operators.reshape import aggregate, with_columns
from macroloom.sources.csv_records import read_csv_records
from macroloom.sources.stata import read_stata


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files into the given schema plus ``RECORD_METADATA_COLUMNS``, using each file's own header."""
    return cast_to_schema(
        read_csv_records(spark, [path], column_defaults(schema)).records, schema
    )


def read_stata_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Stata datasets into the given schema, in parallel across files. A corrupt file fails the read."""
    id_column, *data_columns = StructType.fromDDL(schema).names

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                pdf = read_stata(content, convert_dates=True)
                if pdf is None:
                    raise ValueError(f"{file_path} is not a complete Stata data set.")
                pdf = pdf.rename(columns=str.lower)
                pdf["economy_id"] = pdf.get("economy_id", DEFAULT_ECONOMY_ID)
                string_pdf = pdf.reindex(columns=data_columns).astype("string")
                yield string_pdf.assign(
                    file_path=file_path, row_no=range(len(string_pdf))
                )

    raw_schema = (
        "".join(f"{name} string, " for name in data_columns)
        + "file_path string, row_no bigint"
    )
    raw_df = materialize(
        spark.read.format("binaryFile")
        .load(path)
        .mapInPandas(decode_batches, raw_schema)
    )
    file_offsets_df = with_exclusive_running_total(
        aggregate(raw_df, ["file_path"], {"n_rows": "count(1)"}),
        ["file_path"],
        "n_rows",
    )
    numbered_df = with_columns(
        skew_join(raw_df, file_offsets_df, ["file_path"], "inner"),
        {id_column: "string(total_before + row_no + 1)"},
    )
    return cast_to_schema(numbered_df.select(id_column, *data_columns), schema)


def column_defaults(schema: str) -> dict[str, str]:
    """Return the default SQL expression for each column, used when the column is missing from a CSV file.

    The first column (the id) defaults to the 1-based record number, ``economy_id`` to ``DEFAULT_ECONOMY_ID``, and all
    other columns to null.
    """
    names = StructType.fromDDL(schema).names
    defaults = {names[0]: "string(line_no)", "economy_id": f"'{DEFAULT_ECONOMY_ID}'"}
    return {name: defaults.get(name, "NULL") for name in names}


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast string columns to their schema types, except for dates. Values that cannot be cast become null."""
    cast_exprs = {
        field.name: _build_cast_expr(quoted(field.name), field)
        for field in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *alias_expressions(
            {name: cast_exprs.get(name, quoted(name)) for name in df.columns}
        )
    )


def cast_date_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns and parse the dates left by :func:`cast_to_schema`. Invalid dates become null."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *alias_expressions(
            {
                f.name: parse_date(f.name) if f.dataType == DateType() else f.name
                for f in fields
            }
        )
    )


def _build_cast_expr(expr: str, field: StructField) -> str:
    if isinstance(field.dataType, DoubleType):
        return parse_number(expr)
    if isinstance(field.dataType, DateType):
        return expr
    # Casting via decimal accepts "1.0" without losing precision on long ids.
    source_expr = (
        f"try_cast({expr} AS decimal(38, 6))"
        if isinstance(field.dataType, IntegralType)
        else expr
    )
    return f"try_cast({source_expr} AS {field.dataType.simpleString()})"
