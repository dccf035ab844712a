"""Streaming jobs that maintain monthly announcement totals and latest rates from new events and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, ECONOMY_EVENT_KEY, MARKET_CONTROLS
from macroloom.functions.dates import format_month_label, month_number_from_date
from macroloom.functions.nested import record
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import aggregate, with_columns
from macroloom.plans.monthly.macro import event_aggregate_expr
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.registry import job
from macroloom.sources.landed import RATE_CSV_FEEDS, numbered_records
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import stream_table
from macroloom.streaming.runner import run_stream, upsert_stream

MONTHLY_INPUT_COLUMNS = ("mp1", "ust2y", "sp500", *MARKET_CONTROLS)
FEED_KEY = (*ECONOMY_KEY, "feed")


def aggregate_monthly_totals(events: DataFrame) -> DataFrame:
    """Sum the market moves and take the first value of each control, per economy and month.

    The source events (at most one per day) are kept in the ``events`` array so that a correction can replace one.
    """
    aggregates = {
        "n_events": "count(1)",
        **{name: event_aggregate_expr(name) for name in MONTHLY_INPUT_COLUMNS},
        "events": f"collect_list({record(['event_date', 'line_id', *MONTHLY_INPUT_COLUMNS])})",
    }
    return aggregate(
        with_columns(
            events, {"month": format_month_label(month_number_from_date("event_date"))}
        ),
        [*ECONOMY_KEY, "month"],
        aggregates,
    )


def _merge_monthly_totals(rows: DataFrame) -> DataFrame:
    return aggregate_monthly_totals(
        keep_last(
            rows.selectExpr(*ECONOMY_KEY, "inline(events)"),
            ECONOMY_EVENT_KEY,
            "line_id",
        )
    )


def latest_rates(files: DataFrame) -> DataFrame:
    """Return the file count, failed (no records) file count and latest non-null rate per economy and CSV feed."""
    aggregates = {
        "files": "count_if(record_no IS NULL OR record_no = 1)",
        "failed_files": "count_if(record_no IS NULL)",
        "latest": "max(struct(obs_date AS latest_date, file_id, record_no, rate)) FILTER (WHERE rate IS NOT NULL)",
    }
    feed_stats = aggregate(
        numbered_records(files, RATE_CSV_FEEDS, keep_barren_files=True),
        FEED_KEY,
        aggregates,
    )
    return feed_stats.selectExpr(
        *FEED_KEY,
        "files",
        "failed_files",
        "latest.latest_date",
        "latest.rate",
        "latest.file_id",
    )


MONTHLY_TOTALS = Table(
    "monthly_totals", keys=("month", *ECONOMY_KEY), merge=_merge_monthly_totals
)
LATEST_RATES = Table("latest_rates", keys=FEED_KEY)


@job
def stream_monthly_event_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly market move totals and first controls. A correction replaces the whole event."""
    output = OutputFolder(spark, output_dir)
    run_stream(
        stream_table(spark, data_dir, "prepared_events", files_per_batch),
        output,
        lambda version, batch_df: version.upsert(
            MONTHLY_TOTALS,
            aggregate_monthly_totals(
                deduplicate_announcements(batch_df, MONTHLY_INPUT_COLUMNS)
            ),
        ),
    )
    return output.read(MONTHLY_TOTALS).drop("events")


@job
def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each CSV rate feed's latest rate and failed file count as downloads arrive."""
    files = stream_table(spark, data_dir, "landed_files", files_per_batch)
    return upsert_stream(
        latest_rates(files), OutputFolder(spark, output_dir), LATEST_RATES
    )
