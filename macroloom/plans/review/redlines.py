"""Compute token-level diffs and redlines for suggested edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import alias_expressions, is_in
from macroloom.operators.edits import (
    ADD,
    EQUAL,
    REMOVE,
    render_redline,
    count_edit_steps,
    tokenize,
    with_edit_script,
)
from macroloom.operators.partitioning import (
    partition_for_compute,
    repartition_small_input,
)
from macroloom.operators.reshape import aggregate
from macroloom.plans.review.queue import CATEGORIES, read_decided_suggestions
from macroloom.registry import job
from macroloom.sources.tables import read_table

POSITION_KEYS = ("run_id", "ordinal")
_TOKEN_COUNT_OPS = {
    "equal_tokens": EQUAL,
    "removed_tokens": REMOVE,
    "added_tokens": ADD,
}


def diff_suggestions(suggestions: DataFrame) -> DataFrame:
    """Add each suggestion's edit script, partitioning by suggestion so that large runs don't cause task skew."""
    return with_edit_script(
        partition_for_compute(suggestions, POSITION_KEYS),
        "original_text",
        "replacement_text",
    )


def summarize_edit_volume(diffs: DataFrame) -> DataFrame:
    """Count suggestions, runs and tokens by category group and status."""
    token_counts = diffs.selectExpr(
        "run_id",
        f"if({is_in('category', CATEGORIES)}, category, 'other') AS category_group",
        "status",
        *alias_expressions(
            {
                name: count_edit_steps("steps", op)
                for name, op in _TOKEN_COUNT_OPS.items()
            }
        ),
    )
    aggregates = {
        "suggestions": "count(1)",
        "runs": "count(DISTINCT run_id)",
        "unchanged": "count_if(removed_tokens + added_tokens = 0)",
        **{name: f"sum({name})" for name in _TOKEN_COUNT_OPS},
    }
    return aggregate(token_counts, ["category_group", "status"], aggregates)


@job
def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly tokenize each document into whitespace, TeX commands, words and single characters."""
    return tokenize(
        repartition_small_input(read_table(spark, data_dir, "documents"), ["doc_id"]),
        ["doc_id"],
        "text",
    )


@job
def suggestion_token_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit script from each suggestion's original text to its current replacement, one step per row."""
    diffs = diff_suggestions(
        read_decided_suggestions(spark, data_dir, ["original_text"])
    )
    steps = diffs.selectExpr(
        *POSITION_KEYS, "posexplode_outer(steps) AS (position, step)"
    ).where("step IS NOT NULL")
    return steps.selectExpr(*POSITION_KEYS, "position + 1 AS step_no", "step.*")


@job
def suggestion_redlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each suggestion's original and replacement text as escaped HTML, marking removed and added tokens."""
    html_columns = {
        "before_html": render_redline("steps", REMOVE, "diff-removed"),
        "after_html": render_redline("steps", ADD, "diff-added"),
    }
    diffs = diff_suggestions(
        read_decided_suggestions(spark, data_dir, ["original_text"])
    )
    return diffs.selectExpr(*POSITION_KEYS, *alias_expressions(html_columns))


@job
def edit_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text the suggestions change across all runs, by category and decision status."""
    return summarize_edit_volume(
        diff_suggestions(
            read_decided_suggestions(spark, data_dir, ["category", "original_text"])
        )
    )
