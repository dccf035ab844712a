"""Aggregate the click log into one decision per suggestion.

A decision is stored as its latest click and latest verdict. Both are max aggregates, so the result is unaffected by
late-arriving clicks, duplicates or how the log is batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import case_when, literal, is_in
from macroloom.operators.partitioning import split_by_range
from macroloom.operators.reshape import aggregate, with_columns
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table

PENDING = "pending"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Action kind -> resulting status. A save leaves the status unchanged but, like the others, stores the editor's text.
STATUS_BY_VERDICT = {"accept": ACCEPTED, "reject": REJECTED, "reset": PENDING}
IS_EDIT = f"suggestion_id IS NOT NULL AND {is_in('action_kind', [*STATUS_BY_VERDICT, 'save'])}"
IS_SEND = is_in("action_kind", ["send", "publish"])

SUGGESTION_KEYS = ("run_id", "suggestion_id")

_STATUS_EXPR = case_when(
    {
        f"action_kind = {literal(kind)}": literal(status)
        for kind, status in STATUS_BY_VERDICT.items()
    }
)
_IS_VERDICT = is_in("action_kind", STATUS_BY_VERDICT)
CLICK_AGGREGATES = {
    "last_click": "max(struct(acted_at, action_id, coalesce(replacement_text, '') AS text))",
    "last_verdict": f"max(if({_IS_VERDICT}, struct(acted_at, action_id, {_STATUS_EXPR} AS status), NULL))",
}
DECISION_COLUMNS = {
    "status": f"coalesce(last_verdict.status, {literal(PENDING)})",
    "replacement_text": "last_click.text",
}


def aggregate_clicks(actions: DataFrame) -> DataFrame:
    """Return each clicked suggestion's ``last_click`` and ``last_verdict``, ordered by time with ties broken by action id."""
    return aggregate(actions.where(IS_EDIT), SUGGESTION_KEYS, CLICK_AGGREGATES)


def _with_decision(folds: DataFrame) -> DataFrame:
    return with_columns(
        folds, {**DECISION_COLUMNS, "last_action_id": "last_click.action_id"}
    )


def _merge_decisions(folds: DataFrame) -> DataFrame:
    return _with_decision(
        aggregate(
            folds, SUGGESTION_KEYS, {name: f"max({name})" for name in CLICK_AGGREGATES}
        )
    )


DECISIONS = Table("decisions", keys=SUGGESTION_KEYS, merge=_merge_decisions)


def merge_actions(output: OutputFolder, actions: DataFrame) -> None:
    """Idempotently upsert one batch of clicks into the stored decisions."""
    with output.new_version() as version:
        version.upsert(DECISIONS, _with_decision(aggregate_clicks(actions)))


def read_stored_decisions(output: OutputFolder) -> DataFrame:
    """Read the current status and text of every suggestion with at least one click."""
    return output.read(DECISIONS).drop(*CLICK_AGGREGATES)


@job
def decision_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the click log into a stored table of current decisions, committing in ``loads`` batches."""
    output = OutputFolder(spark, output_dir)
    for batch in split_by_range(
        read_table(spark, data_dir, "review_actions"), "action_id", loads
    ):
        merge_actions(output, batch)
    return read_stored_decisions(output)
