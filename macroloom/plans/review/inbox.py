"""Parse review runs from JSON pushes and extract the suggestions from each run's latest valid push.

A run's suggestions come from a single payload, so their number is bounded by the size of one input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import literal
from macroloom.functions.text import parse_json_object
from macroloom.operators.partitioning import repartition_small_input
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import with_columns, with_columns_evaluated_once
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table

SUGGESTION_FIELDS = (
    "category",
    "status",
    "original_text",
    "replacement_text",
    "rationale",
    "context_before",
    "context_after",
)

# Parse the run id as a variant to distinguish "7" from 7. Parse the suggestions as strings so that one malformed
# element does not invalidate the others.
_ENVELOPE_SCHEMA = "run_id: variant, source_path: string, generated_at: string, suggestions: array<string>"

SUGGESTIONS = Table("suggestions")
MALFORMED_PUSHES = Table("malformed_pushes")


def parse_pushes(inbox: DataFrame) -> DataFrame:
    """Add ``envelope``, which is null unless the payload is a well-formed JSON object."""
    return with_columns_evaluated_once(
        repartition_small_input(inbox, ["push_id"]),
        {"envelope": parse_json_object("payload", _ENVELOPE_SCHEMA)},
    )


def get_latest_suggestions(
    inbox: DataFrame, fields: Sequence[str] = SUGGESTION_FIELDS
) -> DataFrame:
    """Explode each run's latest valid push into one row per suggestion, with a 1-based ``ordinal``.

    A valid push has a run id and at least one suggestion. Only the given ``fields`` are parsed and shuffled.
    """
    run_id_expr = "if(schema_of_variant(envelope.run_id) = 'STRING', string(envelope.run_id), NULL)"
    valid_pushes = with_columns(parse_pushes(inbox), {"run_id": run_id_expr}).where(
        "run_id != '' AND size(envelope.suggestions) > 0"
    )
    schema = literal(", ".join(f"{name} string" for name in ("id", *fields)))
    metadata_columns = {
        "push_id": "push_id",
        "source_path": "envelope.source_path",
        "generated_at": "envelope.generated_at",
    }
    elements_expr = (
        f"transform(envelope.suggestions, element -> from_json(element, {schema}))"
    )
    latest_pushes = keep_last(
        valid_pushes,
        ["run_id"],
        "push_id",
        {**metadata_columns, "elements": elements_expr},
    )
    exploded = latest_pushes.selectExpr(
        "*", "posexplode(elements) AS (position, element)"
    )
    return exploded.selectExpr(
        "run_id",
        "position + 1 AS ordinal",
        *metadata_columns,
        "element.id AS suggestion_id",
        *(f"element.{name}" for name in fields),
    )


@job
def review_inbox_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the suggestions from each run's latest valid push, and a report of the malformed pushes."""
    inbox = read_table(spark, data_dir, "review_inbox")
    malformed = parse_pushes(inbox).where("envelope IS NULL").drop("envelope")
    with OutputFolder(spark, output_dir).new_version() as version:
        suggestions, _ = version.replace_all(
            {SUGGESTIONS: get_latest_suggestions(inbox), MALFORMED_PUSHES: malformed}
        )
    return suggestions
