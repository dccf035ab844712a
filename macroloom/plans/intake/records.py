"""Load a table's CSV files record by record and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import union_all
from macroloom.registry import job
from macroloom.sources.csv_records import RECORD_METADATA_COLUMNS, read_csv_records
from macroloom.sources.files import column_defaults, cast_to_schema, cast_date_columns
from macroloom.sources.filesystem import Location
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.strictness import checked_strictly, is_strict
from macroloom.sources.tables import SCHEMAS, MissingInputError

MALFORMED_RECORDS = Table("malformed_records")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the file path, record number, error and raw text of each malformed record."""
    return records.where("record_problem IS NOT NULL").select(*RECORD_METADATA_COLUMNS)


@job
def csv_records_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "review_actions",
) -> DataFrame:
    """Load one table's CSV files, which may contain multiline fields, and quarantine malformed records.

    Valid records are written to ``<output>/<table>.parquet``, so downstream jobs can use the output folder as input.
    Returns every record with its ``file_path`` and ``record_no``; data columns are null for ``malformed`` records.
    """
    source = Location(spark, f"{data_dir}/{table}.csv")
    target_table = Table(f"{table}.parquet")
    if not source.exists():
        raise MissingInputError(f"There are no CSV files at {source.path}.")
    output = OutputFolder(spark, output_dir)
    with scratch_tables(spark) as materialize, output.new_version() as version:
        records = read_csv_records(
            spark, [source.path], column_defaults(SCHEMAS[table]), materialize
        ).records
        valid_df = cast_to_schema(
            records.where("record_problem IS NULL"), SCHEMAS[table]
        )
        if is_strict(spark):
            valid_df = checked_strictly(valid_df, table)
        typed_df = cast_date_columns(
            valid_df, f"file_path string, record_no bigint, {SCHEMAS[table]}"
        )
        version.replace_all(
            {target_table: typed_df, MALFORMED_RECORDS: malformed_records(records)}
        )
        version.fix_path(target_table)
    return union_all(
        output.read(MALFORMED_RECORDS).selectExpr(
            "file_path", "record_no", "true AS malformed"
        ),
        output.read(target_table).selectExpr("*", "false AS malformed"),
    )
