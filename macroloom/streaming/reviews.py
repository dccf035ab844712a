"""Streaming jobs that maintain review decisions and run progress from review actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import alias_expressions, over
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import aggregate, with_columns, join_on_keys
from macroloom.plans.review.decisions import (
    DECISION_COLUMNS,
    CLICK_AGGREGATES,
    IS_EDIT,
    IS_SEND,
    SUGGESTION_KEYS,
)
from macroloom.plans.review.inbox import get_latest_suggestions
from macroloom.plans.review.queue import (
    DECISION_FIELDS,
    IS_DONE,
    STATUS_COUNTS,
    apply_decisions,
)
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table, Version
from macroloom.sources.tables import SCHEMAS, empty_table, read_table, stream_table
from macroloom.streaming.runner import run_stream, upsert_stream

RUN_KEY = ("run_id",)


def _keep_latest_pushes(suggestions: DataFrame) -> DataFrame:
    flagged = with_columns(
        suggestions, {"is_newest": f"push_id = max(push_id) {over(RUN_KEY)}"}
    )
    return flagged.where("is_newest").drop("is_newest").distinct()


DECISIONS = Table("decisions", keys=SUGGESTION_KEYS)
SUGGESTIONS = Table("suggestions", keys=RUN_KEY, merge=_keep_latest_pushes)
LOADED_PUSHES = Table("loaded_pushes", keys=("push_id",))
CLICKS = Table(
    "clicks",
    keys=SUGGESTION_KEYS,
    merge=lambda df: keep_last(df, SUGGESTION_KEYS, "actions"),
)
PROGRESS = Table("progress", keys=RUN_KEY)


def aggregate_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate, aggregate and count actions per suggestion. A run's sends are grouped under a null suggestion ID.

    Duplicates can arrive at any time, so an exact count requires keeping every action ID in state. That state is
    partitioned by action ID, not by run.
    """
    deduplicated = actions.where(f"({IS_EDIT}) OR {IS_SEND}").dropDuplicates(
        ["action_id"]
    )
    keyed = with_columns(
        deduplicated, {"suggestion_id": f"if({IS_SEND}, NULL, suggestion_id)"}
    )
    return aggregate(
        keyed, SUGGESTION_KEYS, {**CLICK_AGGREGATES, "actions": "count(1)"}
    )


def compute_review_progress(
    suggestions: DataFrame, aggregated_actions: DataFrame
) -> DataFrame:
    """Count each run's suggestions by status, its suggestions with at least one click, and its sends."""
    with_decisions = apply_decisions(
        suggestions, aggregated_actions.select(*SUGGESTION_KEYS, *CLICK_AGGREGATES)
    )
    run_stats = aggregate(
        with_decisions,
        RUN_KEY,
        {**STATUS_COUNTS, "touched": "count_if(touched)", "done": IS_DONE},
    )
    send_counts = aggregated_actions.where("suggestion_id IS NULL").select(
        *RUN_KEY, "actions"
    )
    return join_on_keys(run_stats, RUN_KEY, send_counts).selectExpr(
        *RUN_KEY, *STATUS_COUNTS, "touched", "coalesce(actions, 0) AS sends", "done"
    )


@job
def stream_decision_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each suggestion's current decision, handling late and duplicate actions."""
    edits = stream_table(spark, data_dir, "review_actions", files_per_batch).where(
        IS_EDIT
    )
    decisions = aggregate_actions(edits).selectExpr(
        *SUGGESTION_KEYS, *alias_expressions(DECISION_COLUMNS), "actions"
    )
    return upsert_stream(decisions, OutputFolder(spark, output_dir), DECISIONS)


@job
def stream_review_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each review run's progress. New pushes are loaded at the start of each call."""
    output = OutputFolder(spark, output_dir)
    with output.new_version() as initial_version:
        _load_new_pushes(initial_version, read_table(spark, data_dir, "review_inbox"))
    actions = stream_table(spark, data_dir, "review_actions", files_per_batch)
    run_stream(
        aggregate_actions(actions),
        output,
        lambda version, batch_df: _upsert_and_recount(version, CLICKS, batch_df),
    )
    return output.read(PROGRESS)


def _load_new_pushes(version: Version, inbox: DataFrame) -> None:
    """Load all pushes starting from the earliest unprocessed one, which is found without scanning the payloads."""
    if version.has(LOADED_PUSHES):
        new_push_ids = inbox.select("push_id").join(
            version.read(LOADED_PUSHES), "push_id", "left_anti"
        )
        (min_push_id,) = new_push_ids.selectExpr("min(push_id)").first()
        if min_push_id is None:
            return
        inbox = inbox.where(f"push_id >= {min_push_id}")
    else:
        version.replace(
            CLICKS,
            aggregate_actions(empty_table(version.spark, SCHEMAS["review_actions"])),
        )
    version.upsert(LOADED_PUSHES, inbox.select("push_id"))
    _upsert_and_recount(
        version, SUGGESTIONS, get_latest_suggestions(inbox, DECISION_FIELDS)
    )


def _upsert_and_recount(version: Version, table: Table, updates: DataFrame) -> None:
    """Upsert new suggestions or clicks, then recompute progress for the affected runs only."""
    with scratch_tables(version.spark) as materialize:
        updates = materialize(updates)
        version.upsert(table, updates)
        affected_runs = updates.select(*RUN_KEY).distinct()
        stored_dfs = (
            version.look_up(source, affected_runs) for source in (SUGGESTIONS, CLICKS)
        )
        version.upsert(PROGRESS, compute_review_progress(*stored_dfs))
