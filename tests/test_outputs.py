"""Tests for output versioning, upserts and crash recovery."""

import csv
import io
import json
import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from macroloom import cli
from macroloom.plans.consensus.months import consensus_csv_export
from macroloom.plans.monthly.store import MONTHS, UNDATED_LINES, merge_macro_lines
from macroloom.plans.rates.history import (
    HISTORY,
    MERGED_FILES,
    merge_downloads,
    rate_history,
    rate_history_upsert,
)
from macroloom.plans.rates.ingest import landed_file_validation
from macroloom.plans.review.decisions import (
    DECISIONS,
    merge_actions,
    read_stored_decisions,
)
from macroloom.session import new_work_dir
from macroloom.sources import outputs
from macroloom.sources.filesystem import Location
from macroloom.sources.outputs import (
    FILE_ROWS_SETTING,
    MissingOutputError,
    OutputFolder,
    Table,
)
from macroloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    assert_stored,
    cross_check,
    make_df,
    settings,
    stop_at_commit,
    stop_at_rename,
    collect_tuples,
)

NUMBERS_TABLE = Table("numbers")
KEYED_TABLE = Table("keyed", keys=("id",))


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        OutputFolder(spark, tmp_path).read(NUMBERS_TABLE)
    with OutputFolder(spark, tmp_path).new_version({"note": "first"}) as version:
        version.replace(NUMBERS_TABLE, spark.range(1))
    with stop_at_commit(), OutputFolder(spark, tmp_path).new_version() as version:
        version.replace(NUMBERS_TABLE, spark.range(2))
    output = OutputFolder(spark, tmp_path)
    assert (
        output.read(NUMBERS_TABLE).count(),
        output.metadata,
        output.superseded_paths(),
    ) == (1, {"note": "first"}, [])
    with output.new_version() as version:
        version.replace(NUMBERS_TABLE, spark.range(3))
    assert (output.read(NUMBERS_TABLE).count(), len(output.superseded_paths())) == (
        3,
        2,
    )


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    second_writer = OutputFolder(spark, tmp_path)
    with first_writer.new_version():
        pass
    with pytest.raises(FileExistsError), second_writer.new_version():
        pass


def numbers(ids_df, value_expr="xxhash64(id)"):
    return ids_df.selectExpr("id", f"bigint({value_expr}) AS value")


def upsert(output, updates_df):
    """Upsert into ``KEYED_TABLE`` and return the total size of the new files in bytes."""
    existing_paths = (
        set(output.paths(KEYED_TABLE)) if output.has(KEYED_TABLE) else set()
    )
    with output.new_version() as version:
        version.upsert(KEYED_TABLE, updates_df)
    return sum(map(os.path.getsize, set(output.paths(KEYED_TABLE)) - existing_paths))


def test_upsert_write_volume_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for n_rows in (4_000, 40_000):
        output = OutputFolder(spark, tmp_path / str(n_rows))
        changed_ids_df = spark.range(7, 2 * n_rows, n_rows // 2)
        with settings(spark, {FILE_ROWS_SETTING: 1000}):
            table_bytes = upsert(output, numbers(spark.range(n_rows)))
            bytes_written.append(upsert(output, numbers(changed_ids_df, "0")))
        stored_df = spark.read.parquet(*output.paths(KEYED_TABLE))
        assert collect_tuples(
            stored_df, "count(1)", "count(DISTINCT id)", "count_if(value = 0)"
        ) == [(n_rows + 2, n_rows + 2, 4)]
        assert len(output.superseded_paths()) == 2 and not set(
            output.superseded_paths()
        ) & set(output.paths(KEYED_TABLE))
    assert (
        bytes_written[1] == pytest.approx(bytes_written[0], rel=0.1)
        and bytes_written[1] < table_bytes / 15
    )
    assert collect_tuples(output.look_up(KEYED_TABLE, spark.range(7, 8))) == [(7, 0)]


def test_upsert_compacts_small_files_and_matches_null_keys(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with patch.object(outputs, "MAX_SMALL_FILES", 2):
        for batch_id, key in enumerate([None, 1, 2, 3, None]):
            upsert(output, make_df(spark, "id bigint, value bigint", [(key, batch_id)]))
        upsert(output, make_df(spark, "id bigint, value bigint", []))
    assert collect_tuples(output.read(KEYED_TABLE)) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (None, 4),
    ]
    [compacted_file] = output.paths(KEYED_TABLE)
    output.path += "/elsewhere"
    with pytest.raises(MissingOutputError, match=Path(compacted_file).name):
        output.read(KEYED_TABLE)


@pytest.mark.parametrize(
    ("as_edition", "renames"),
    [(True, 4), (False, 5)],
    ids=["an edition", "two exports"],
)
def test_multi_table_publish_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, as_edition, renames
):
    tables = [Table("left"), Table("right")]
    publish_dir = tmp_path / "current" if as_edition else tmp_path

    def publish(number):
        output = OutputFolder(spark, tmp_path)
        with (output.new_edition if as_edition else output.new_version)(
            {"number": number}
        ) as version:
            version.replace_all(
                dict.fromkeys(tables, spark.range(number, number + 1, 1, 1))
            )
            for table in [] if as_edition else tables:
                version.fix_path(table)

    def read_published_ids():
        return [
            pq.read_table(publish_dir / table.name)["id"][0].as_py()
            for table in tables
            if (publish_dir / table.name).exists()
        ]

    publish(-1)
    editions = [-1]
    for rename_index in range(renames):
        with stop_at_rename(rename_index):
            publish(rename_index)
        assert len(set(read_published_ids())) <= 1
        editions.append(OutputFolder(spark, tmp_path).metadata["number"])
        assert read_published_ids() == [editions[-1]] * 2 and editions[-1] in (
            rename_index,
            editions[-2],
        )
    assert editions[1] == -1 and editions[-1] == renames - 1


@pytest.mark.parametrize(("export", "name"), [(consensus_csv_export, "consensus")])
def test_second_export_replaces_first(spark, odd_tables, tmp_path, export, name):
    counts = [export(spark, odd_tables, str(tmp_path)).count() for _ in range(2)]
    csv_texts = [
        part_file.read_bytes().decode()
        for part_file in (tmp_path / name).rglob("*.csv")
    ]
    assert (
        counts
        == [
            sum(
                len(list(csv.DictReader(io.StringIO(text, newline=""))))
                for text in csv_texts
            )
        ]
        * 2
    )
    assert (
        sum(
            "_superseded" in path
            for path in OutputFolder(spark, tmp_path).superseded_paths()
        )
        == 1
    )


def test_late_arriving_download_is_merged_exactly_once(spark, tmp_path):
    feed_dir = tmp_path / "landed_files" / "economy_id=1" / "feed=ffr_csv"
    feed_dir.mkdir(parents=True)
    for name, mtime, day in (("m.csv", 5, 1), ("a.csv", 5, 2), ("z.csv", 1, 3)):
        (feed_dir / name).write_text(
            f"date,DFF\n2020-01-0{day},{day}\n2020-01-09,{day}"
        )
        os.utime(feed_dir / name, (mtime, mtime))
        history_df = rate_history_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    actual = collect_tuples(history_df, "day(obs_date)", "rate", "first_rate", "files")
    assert actual == [(1, 1, 1, 1), (2, 2, 2, 1), (3, 3, 3, 1), (9, 3, 1, 3)]


def test_job_cleans_up_temporary_tables(spark, odd_tables, tmp_path):
    work_root = Location(spark, new_work_dir(spark, "probe").rpartition("/")[0])
    names_before = work_root.names()
    landed_file_validation(spark, odd_tables, str(tmp_path))
    assert work_root.names() == names_before


def test_local_mode_creates_work_dir_without_changing_session_conf():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert Path(new_work_dir(session, "step")).parent.is_dir() and not session.conf


def test_cluster_requires_shared_work_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert new_work_dir(configured_session, "step").startswith("hdfs:///work/step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(SimpleNamespace(conf={}, sparkContext=context), "step")


def merge_out_of_order(spark, tmp_path, merge_fn, df):
    """Merge ``df`` as two interleaved batches, interrupting and retrying one and replaying the other."""
    odd_df, even_df = (
        df.where(f"{df.columns[0]} % 2 = {remainder}") for remainder in (1, 0)
    )
    merge_fn(OutputFolder(spark, tmp_path), odd_df)
    with stop_at_commit():
        merge_fn(OutputFolder(spark, tmp_path), even_df)
    for batch_df in (even_df, odd_df):
        merge_fn(OutputFolder(spark, tmp_path), batch_df)
    return OutputFolder(spark, tmp_path)


def test_rate_history_merge_is_idempotent_and_order_independent(
    spark, odd_tables, tmp_path, large_input_plans
):
    output = merge_out_of_order(
        spark, tmp_path, merge_downloads, read_table(spark, odd_tables, "landed_files")
    )
    assert_same_rows(
        rate_history(output), cross_check(odd_tables, "rate_history_upsert")
    )
    assert_stored(output, HISTORY, cross_check(odd_tables, "rate_history_upsert"))
    feeds = cross_check(odd_tables, "stream_latest_rates")
    assert output.read(MERGED_FILES).count() == sum(feed["files"] for feed in feeds)


def test_macro_table_merge_is_idempotent_and_order_independent(
    spark, odd_tables, tmp_path
):
    output = merge_out_of_order(
        spark,
        tmp_path,
        merge_macro_lines,
        read_table(spark, odd_tables, "macro_months"),
    )
    assert_same_rows(output.read(MONTHS), cross_check(odd_tables, "macro_months_merge"))
    assert_stored(output, MONTHS, cross_check(odd_tables, "macro_months_merge"))
    assert collect_tuples(output.read(UNDATED_LINES), "economy_id") == [(4,)]


def test_decision_merge_is_idempotent_and_order_independent(
    spark, odd_tables, tmp_path
):
    output = merge_out_of_order(
        spark, tmp_path, merge_actions, read_table(spark, odd_tables, "review_actions")
    )
    assert_same_rows(
        read_stored_decisions(output), cross_check(odd_tables, "decision_log_upsert")
    )
    assert_stored(output, DECISIONS, cross_check(odd_tables, "decision_log_upsert"))


def read_published_records(output, table):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    part_files = sorted(Path(*output.paths(table)).glob("*.json"))
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def test_cli_writes_result_and_reports_invalid_arguments(
    spark, odd_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "shock_lag_design",
            odd_tables,
            str(tmp_path),
            "--format",
            "json",
            "shock_lags=2",
        ]
    )
    assert capsys.readouterr().out.startswith(f"shock_lag_design\t{tmp_path}/v000001-")
    assert (
        len(
            read_published_records(
                OutputFolder(spark, tmp_path), Table("shock_lag_design")
            )[0]["event_lags"]
        )
        == 2
    )
    error_cases = {
        "lags": [odd_tables, "out", "lags=2"],
        "does not exist": [str(tmp_path / "absent"), "out"],
    }
    for message, arguments in error_cases.items():
        with pytest.raises(SystemExit):
            cli.main(["shock_lag_design", *arguments])
        assert message in capsys.readouterr().err
