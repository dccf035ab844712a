"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from macroloom.session import SHUFFLE_PARTITIONS_CONF, STATE_STORE_PROVIDER_CONF
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.streaming.markets import stream_latest_rates, stream_monthly_event_totals
from macroloom.streaming.reviews import stream_decision_state, stream_review_progress
from macroloom.streaming.runner import INTERVAL_SETTING
from macroloom.streaming.surveys import stream_nowcast_revisions, stream_revision_shares
from tests.support import (
    add_rows,
    assert_same_rows,
    assert_stored,
    cross_check,
    settings,
    stop_at_commit,
    table_rows,
)

# Streaming job -> (source table, sink table)
STREAMS = {
    stream_decision_state: ("review_actions", "decisions"),
    stream_review_progress: ("review_actions", "progress"),
    stream_revision_shares: ("survey_responses", "revision_shares"),
    stream_nowcast_revisions: ("survey_responses", "nowcast_revisions"),
    stream_monthly_event_totals: ("prepared_events", "monthly_totals"),
    stream_latest_rates: ("landed_files", "latest_rates"),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_tables, tmp_path, stream
):
    source_table, sink_table = STREAMS[stream]
    rows = list(table_rows(odd_tables, source_table))
    pushes = table_rows(odd_tables, "review_inbox")
    random.Random(0).shuffle(rows)
    data_dir = add_rows(tmp_path, "review_inbox", pushes[1::2])
    output_dir = str(tmp_path / "out")
    for batch_index in range(2):
        add_rows(data_dir, source_table, rows[batch_index::3])

    # Fail after the second micro-batch commits to the sink but before the checkpoint records it, forcing a replay.
    def is_second_batch():
        return Path(output_dir, "_stream", "offsets", "1").exists()

    with stop_at_commit(when=is_second_batch, after=True):
        stream(spark, data_dir, output_dir, files_per_batch=1)
    add_rows(data_dir, source_table, rows[2::3])
    add_rows(data_dir, "review_inbox", pushes[::2])
    assert_same_rows(
        stream(spark, data_dir, output_dir), cross_check(odd_tables, stream.__name__)
    )
    assert_stored(
        OutputFolder(spark, output_dir),
        Table(sink_table),
        cross_check(odd_tables, stream.__name__),
    )


def test_state_store_uses_rocksdb_and_caps_partitions_at_local_core_count(
    spark, odd_tables, tmp_path
):
    with settings(spark, {SHUFFLE_PARTITIONS_CONF: 2000}):
        stream_decision_state(spark, odd_tables, str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "2000"
    assert (
        len(list(tmp_path.glob("_stream/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert "RocksDB" in (tmp_path / "_stream" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_CONF, None) is None


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "prepared_events.parquet").mkdir()
    assert stream_monthly_event_totals(spark, str(tmp_path)).isEmpty()


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, odd_tables, tmp_path
):
    actions = table_rows(odd_tables, "review_actions")
    data_dir = add_rows(tmp_path, "review_actions", actions[::2])
    [late_file] = Path(
        add_rows(tmp_path / "late", "review_actions", actions[1::2])
    ).glob("*/*.parquet")
    with settings(spark, {INTERVAL_SETTING: "1 second"}), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_decision_state, spark, data_dir, str(tmp_path / "out")
        )
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            late_file.rename(tmp_path / "review_actions.parquet" / late_file.name)
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert_same_rows(future.result(), cross_check(odd_tables, "stream_decision_state"))
