"""Ingest downloaded rate files into typed tables and validate each file against its feed's layout."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import case_when, alias_expressions, is_in
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import aggregate, with_columns, union_all
from macroloom.registry import job
from macroloom.sources.downloads import DOWNLOAD_NAME, IS_PART
from macroloom.sources.landed import (
    CURVE_FEEDS,
    FEED_LAYOUTS,
    SOURCE_FILE_COLUMNS,
    RATE_CSV_FEEDS,
    RECORDS_BEFORE,
    dated_records,
    numbered_records,
    extract_record_dates,
)
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_raw_table, read_table

CONTENT_COLUMNS = ("file_text", "file_bytes")

RECORDS = Table("records")
FILES_WITHOUT_ROWS = Table("files_without_rows")
FILE_CHECKS = Table("file_checks")
QUARANTINE = Table("quarantine")

# Roll up per-part results to file level. Parts share a header, so statuses can only differ between 'ok' and 'no_rows'.
_FILE_CHECK_AGGREGATES = {
    "status": "if(sum(dated) > 0, 'ok', min(status))",
    "records": "sum(records)",
    "dated": "sum(dated)",
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
    **{
        name: f"any_value({name}) FILTER (WHERE NOT {IS_PART})"
        for name in CONTENT_COLUMNS
    },
}


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, total and dated record counts, and date range.

    The status is the first match among 'unknown_feed', 'empty', 'unreadable', 'no_rows' and 'ok'. Invalid files
    retain their content so they can be quarantined without a second read.

    Loose downloads also retain their ``DOWNLOAD_NAME``. Large ones are validated in parts, so that name is the only
    reference to their content.
    """
    if IS_PART not in files.columns:
        return _validate_file_rows(files, SOURCE_FILE_COLUMNS)
    file_keys = [*SOURCE_FILE_COLUMNS, DOWNLOAD_NAME]
    return aggregate(
        _validate_file_rows(files, [*file_keys, IS_PART]),
        file_keys,
        _FILE_CHECK_AGGREGATES,
    )


def _validate_file_rows(
    files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    is_known_feed = is_in("feed", FEED_LAYOUTS)
    parsed = union_all(
        extract_record_dates(files, FEED_LAYOUTS), files.where(f"NOT {is_known_feed}")
    )
    status_expr = case_when(
        {
            f"NOT {is_known_feed}": "'unknown_feed'",
            "content_size = 0": "'empty'",
            "dates IS NULL": "'unreadable'",
            "array_max(dates) IS NULL": "'no_rows'",
        },
        otherwise="'ok'",
    )
    return with_columns(parsed, {"status": status_expr}).selectExpr(
        *passthrough_columns,
        "status",
        "bigint(coalesce(array_size(dates), 0)) AS records",
        "bigint(coalesce(array_size(array_compact(dates)), 0)) AS dated",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
        *alias_expressions(
            {name: f"if(status = 'ok', NULL, {name})" for name in CONTENT_COLUMNS}
        ),
    )


@job
def rate_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest overnight and bill rates from CSV downloads with differing headers into one typed table."""
    columns = ["file_id", "record_no", "economy_id", "feed", "obs_date", "rate"]
    return _ingest(spark, data_dir, output_dir, RATE_CSV_FEEDS, columns)


@job
def yield_curve_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest one- and two-year yields from curve downloads, which have a free-text preamble, into a typed table."""
    columns = [
        "file_id",
        "record_no",
        "economy_id",
        "feed",
        "obs_date",
        "rate_1y",
        "rate_2y",
    ]
    return _ingest(spark, data_dir, output_dir, CURVE_FEEDS, columns)


@job
def reference_rate_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the effective overnight rate from JSON downloads, which mix several rate types, into a typed table."""
    columns = ["file_id", "record_no", "economy_id", "obs_date", "rate"]
    return _ingest(spark, data_dir, output_dir, ["ffr_json"], columns)


@job
def stata_rate_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest overnight rates from Stata files into a typed table with each row's source file and row number."""
    columns = ["file_id", "record_no AS row_no", "economy_id", "obs_date", "rate"]
    return _ingest(
        spark, data_dir, output_dir, ["ffr_dta"], columns, read=dated_records
    )


@job
def landed_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every download against its feed's layout and quarantine the invalid files."""
    with scratch_tables(spark) as materialize, OutputFolder(
        spark, output_dir
    ).new_version() as version:
        validation_results = materialize(
            validate_files(read_raw_table(spark, data_dir, "landed_files"))
        )
        tables = {
            FILE_CHECKS: validation_results.drop(*CONTENT_COLUMNS, DOWNLOAD_NAME),
            QUARANTINE: validation_results.where("status != 'ok'"),
        }
        file_checks, _ = version.replace_all(tables)
    return file_checks


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feeds: Sequence[str],
    columns: Sequence[str],
    read: Callable[[DataFrame, Sequence[str]], DataFrame] = numbered_records,
) -> DataFrame:
    """Write the feeds' dated records, including duplicates, and a report of the files that produced no records."""
    files = read_table(spark, data_dir, "landed_files").where(is_in("feed", feeds))
    with OutputFolder(spark, output_dir).new_version() as version:
        records = version.replace(RECORDS, read(files, feeds).selectExpr(*columns))
        ingested_file_ids = records.select("file_id").distinct()
        files_without_rows = files.drop(*CONTENT_COLUMNS, RECORDS_BEFORE, IS_PART).join(
            ingested_file_ids, "file_id", "left_anti"
        )
        version.replace(FILES_WITHOUT_ROWS, files_without_rows.distinct())
    return records
