"""Build each run's review queue and its summary counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import literal, is_in, over
from macroloom.functions.text import context_snippet, default_if_empty
from macroloom.operators.reshape import (
    aggregate,
    aggregate_and_unpivot,
    with_columns,
    join_on_keys,
)
from macroloom.plans.review.decisions import (
    ACCEPTED,
    PENDING,
    REJECTED,
    SUGGESTION_KEYS,
    aggregate_clicks,
)
from macroloom.plans.review.inbox import get_latest_suggestions
from macroloom.registry import job
from macroloom.sources.tables import read_tables

CATEGORIES = ("grammar", "style", "content")
DEFAULT_RATIONALE = "No rationale provided."

DECISION_FIELDS = ("status", "replacement_text")
IS_PENDING = f"status = {literal(PENDING)}"
_KNOWN_STATUSES = (PENDING, ACCEPTED, REJECTED)
STATUS_COUNTS = {
    "total": "count(1)",
    **{name: f"count_if(status = {literal(name)})" for name in _KNOWN_STATUSES},
}
IS_DONE = f"count_if({IS_PENDING}) = 0"


def apply_decisions(suggestions: DataFrame, latest_clicks: DataFrame) -> DataFrame:
    """Set each suggestion's current ``status`` and ``replacement_text``, and flag clicked ones as ``touched``.

    A click's text takes precedence even if it is empty. Suggestions with the same id in a run share one decision,
    initialized from the last of them; those with a null id are handled individually. Clicks on unknown suggestions
    are ignored.
    """
    suggestion_window = over(
        [*SUGGESTION_KEYS, "if(suggestion_id IS NULL, ordinal, 0)"]
    )
    initial_state = with_columns(
        suggestions,
        {
            name: f"max_by({name}, ordinal) {suggestion_window}"
            for name in DECISION_FIELDS
        },
    )
    decision_exprs = {
        "status": f"coalesce(last_verdict.status, {default_if_empty('status', PENDING)})",
        "replacement_text": "coalesce(last_click.text, replacement_text, '')",
        "touched": "last_click IS NOT NULL",
    }
    return with_columns(
        join_on_keys(initial_state, SUGGESTION_KEYS, latest_clicks), decision_exprs
    ).drop("last_click", "last_verdict")


def read_decided_suggestions(
    spark: SparkSession, data_dir: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Read all current suggestions with their decisions and any ``extra_fields``."""
    inbox, actions = read_tables(spark, data_dir, "review_inbox", "review_actions")
    return apply_decisions(
        get_latest_suggestions(inbox, [*DECISION_FIELDS, *extra_fields]),
        aggregate_clicks(actions),
    )


def build_review_queue(suggestions: DataFrame) -> DataFrame:
    """Rank each run's suggestions, pending ones first and otherwise in their original order."""
    pending_first_window = over(["run_id"], f"NOT ({IS_PENDING}), ordinal")
    return with_columns(
        suggestions, {"queue_rank": f"row_number() {pending_first_window}"}
    ).selectExpr(
        "run_id",
        "ordinal",
        "suggestion_id",
        "category",
        *DECISION_FIELDS,
        f"{default_if_empty('rationale', DEFAULT_RATIONALE)} AS rationale",
        f"{context_snippet('context_before', 'context_after')} AS context",
        "queue_rank",
        f"queue_rank = 1 AND {IS_PENDING} AS is_next",
    )


def count_by_status(suggestions: DataFrame) -> DataFrame:
    """Count each run's suggestions by status. An unknown status is treated as decided."""
    other_count_expr = f"count_if(NOT {is_in('status', _KNOWN_STATUSES)})"
    return aggregate(
        suggestions,
        ["run_id"],
        {**STATUS_COUNTS, "other": other_count_expr, "done": IS_DONE},
    )


def summarize_category_filters(suggestions: DataFrame) -> DataFrame:
    """Return total and pending counts and the first pending ordinal per run and filter, including zero counts."""
    filters = {
        "all": "true",
        **{name: f"category = {literal(name)}" for name in CATEGORIES},
    }
    aggregates = {
        name: {
            "suggestions": f"count_if({predicate})",
            "pending": f"count_if({predicate} AND {IS_PENDING})",
            "next_ordinal": f"min(if({predicate} AND {IS_PENDING}, ordinal, NULL))",
        }
        for name, predicate in filters.items()
    }
    return aggregate_and_unpivot(
        suggestions, ["run_id"], ["category_filter"], aggregates
    )


@job
def review_queue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's review queue of suggestions with their decision and context, pending ones first."""
    fields = ["category", "rationale", "context_before", "context_after"]
    return build_review_queue(read_decided_suggestions(spark, data_dir, fields))


@job
def review_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's pending, accepted and rejected suggestions, and flag whether the run is done."""
    return count_by_status(read_decided_suggestions(spark, data_dir))


@job
def review_category_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggestion count and next pending suggestion for each run and category filter."""
    return summarize_category_filters(
        read_decided_suggestions(spark, data_dir, ["category"])
    )
