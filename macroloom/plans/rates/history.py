"""Incrementally upsert new and restated daily rates into the stored rate history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import literal, is_in
from macroloom.operators.reshape import aggregate, with_columns
from macroloom.registry import job
from macroloom.sources.downloads import DOWNLOAD_NAME
from macroloom.sources.landed import RATE_CSV_FEEDS, dated_records
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table

SERIES_DAY_KEYS = ("economy_id", "feed", "obs_date")


def _merge_days(rows: DataFrame) -> DataFrame:
    """Take each date's ``rate`` from the newest file and ``first_rate`` from the oldest, regardless of merge order."""
    aggregates = {
        "rate": "max_by(rate, file_id)",
        "first_rate": "min_by(first_rate, first_file_id)",
        "file_id": "max(file_id)",
        "first_file_id": "min(first_file_id)",
        "files": "sum(files)",
    }
    return with_columns(
        aggregate(rows, SERIES_DAY_KEYS, aggregates),
        {"restated": "rate IS DISTINCT FROM first_rate"},
    )


# Updates restate recent dates and have recent ids, so this key order lets upserts rewrite few files.
HISTORY = Table(
    "rate_history", keys=("obs_date", "economy_id", "feed"), merge=_merge_days
)
MERGED_FILES = Table("merged_files", keys=("file_id",))


def merge_downloads(output: OutputFolder, files: DataFrame) -> None:
    """Upsert CSV rate downloads into the stored history, skipping files that were already merged.

    The history and the list of merged files are committed atomically, so each file is merged exactly once even if
    a run is interrupted.
    """
    has_download_name = DOWNLOAD_NAME in files.columns
    new_files = with_columns(
        files, {} if has_download_name else {DOWNLOAD_NAME: "string(NULL)"}
    ).where(is_in("feed", RATE_CSV_FEEDS))
    if output.has(MERGED_FILES):
        merged_files = output.read(MERGED_FILES)
        new_files = (
            _find_unmerged_loose_files(new_files, merged_files)
            if has_download_name
            else new_files.join(merged_files, "file_id", "left_anti")
        )
    records = dated_records(new_files.drop(DOWNLOAD_NAME), RATE_CSV_FEEDS)
    rates_per_file = aggregate(
        records, [*SERIES_DAY_KEYS, "file_id"], {"rate": "max_by(rate, record_no)"}
    )
    updates = _merge_days(
        rates_per_file.selectExpr(
            "*", "rate AS first_rate", "file_id AS first_file_id", "1L AS files"
        )
    )
    with output.new_version() as version:
        version.upsert_all(
            {
                HISTORY: updates,
                MERGED_FILES: new_files.select("file_id", DOWNLOAD_NAME).distinct(),
            }
        )


def _find_unmerged_loose_files(files: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Return the loose downloads not yet merged, with their ids offset above all merged file ids.

    File ids are reassigned on every directory listing, so files are matched by name and stored ids stay unchanged.
    """
    new_files = files.join(merged_files, DOWNLOAD_NAME, "left_anti")
    (max_merged_id,), (min_new_id,) = (
        merged_files.selectExpr("max(file_id)").first(),
        new_files.selectExpr("min(file_id)").first(),
    )
    return with_columns(
        new_files,
        {
            "file_id": f"file_id + {max(0, (max_merged_id or 0) + 1 - (min_new_id or 0))}"
        },
    )


def rate_history(output: OutputFolder) -> DataFrame:
    """Read the stored history: each date's current rate, first rate and source file count."""
    return output.read(HISTORY).drop("first_file_id")


@job
def rate_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_before: str = "2025-01-01",
) -> DataFrame:
    """Update the stored rate history by backfilling older downloads first, then upserting the rest."""
    files = read_table(spark, data_dir, "landed_files")
    output = OutputFolder(spark, output_dir)
    is_backfill = f"fetched_at < cast({literal(backfill_before)} AS timestamp_ntz)"
    merge_downloads(output, files.where(is_backfill))
    merge_downloads(output, files.where(f"NOT ({is_backfill})"))
    return rate_history(output)
