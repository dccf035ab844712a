"""Helpers for running a streaming query that writes to a versioned output directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from macroloom.session import stream_settings
from macroloom.sources.outputs import OutputFolder, Table, Version
from macroloom.sources.tables import empty_table

WriteBatch = Callable[[Version, DataFrame], None]

# Trigger interval for an always-on stream, e.g. "5 minutes". If unset, the query processes available data and stops.
INTERVAL_SETTING = "spark.macroloom.streamInterval"


def run_stream(
    stream_df: DataFrame, output: OutputFolder, write_batch: WriteBatch
) -> None:
    """Pass the stream's new or updated rows to ``write_batch``, committing one output version per micro-batch.

    Offsets and state are checkpointed in the output directory, so the next run resumes where this one ended. A batch
    may be replayed after a restart, so ``write_batch`` must be idempotent. If ``INTERVAL_SETTING`` is set in the
    session config, the call blocks until the query is stopped.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with output.new_version() as version:
            write_batch(version, batch_df)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output.path}/_stream"
    )
    interval = output.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with stream_settings(output.spark):
        query = writer.foreachBatch(commit_batch).trigger(**trigger).start()
    query.awaitTermination()
    if not output.version:
        commit_batch(empty_table(output.spark, stream_df.schema.toDDL()), -1)


def upsert_stream(updates: DataFrame, output: OutputFolder, table: Table) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return that table."""
    run_stream(
        updates, output, lambda version, batch_df: version.upsert(table, batch_df)
    )
    return output.read(table)
