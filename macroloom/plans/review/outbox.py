"""Export one outbox record per sent run, with a snapshot of its decisions as of the latest send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.dates import format_utc_timestamp
from macroloom.functions.nested import record
from macroloom.operators.partitioning import skew_join
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import aggregate
from macroloom.plans.review.decisions import IS_EDIT, IS_SEND, aggregate_clicks
from macroloom.plans.review.inbox import get_latest_suggestions
from macroloom.plans.review.queue import DECISION_FIELDS, apply_decisions
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_tables

OUTBOX = Table("outbox", "json")

_ACTION_ORDER = "struct(acted_at, action_id)"


def build_outbox_records(suggestions: DataFrame, actions: DataFrame) -> DataFrame:
    """Build one record per known, sent run, listing all suggestions (including pending ones) in their original order."""
    send_columns = {
        "sent": _ACTION_ORDER,
        "decided_at": format_utc_timestamp("acted_at"),
        "publish": "action_kind = 'publish'",
    }
    latest_sends = keep_last(
        actions.where(IS_SEND), ["run_id"], _ACTION_ORDER, send_columns
    )
    edits = skew_join(actions.where(IS_EDIT), latest_sends, ["run_id"], "inner")
    decisions = apply_decisions(
        suggestions, aggregate_clicks(edits.where(f"{_ACTION_ORDER} < sent"))
    )
    decision_struct = record(
        {"id": "suggestion_id", **{name: name for name in DECISION_FIELDS}}
    )
    sorted_decisions_expr = f"sort_array(collect_list(struct(ordinal, {decision_struct} AS decision))).decision"
    runs = aggregate(decisions, ["run_id"], {"decisions": sorted_decisions_expr})
    return runs.join(latest_sends, "run_id").select(
        "run_id", "decided_at", "publish", "decisions"
    )


@job
def review_decisions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON record per sent run, and return the written decisions, one per row."""
    inbox, actions = read_tables(spark, data_dir, "review_inbox", "review_actions")
    records = build_outbox_records(
        get_latest_suggestions(inbox, DECISION_FIELDS), actions
    )
    exported = OutputFolder(spark, output_dir).export(OUTBOX, records)
    return exported.selectExpr(
        "*", "posexplode(decisions) AS (position, decision)"
    ).selectExpr(
        "run_id",
        "position + 1 AS ordinal",
        "decided_at",
        "publish",
        "decision.id AS suggestion_id",
        *(f"decision.{name}" for name in DECISION_FIELDS),
    )
