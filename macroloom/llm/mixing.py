"""Temperature-based source mixing, implemented entirely in Spark SQL.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``: exponent 1 preserves the corpus
distribution, and 0 weights all sources equally. Documents are sampled by these weights under a token budget. Each
source's documents are hashed into blocks, and every epoch (one pass over the source) reads the blocks in a different
permutation until the source's quota is reached. Since the order is hash-based, one cutoff per source defines the
whole mixture.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from macroloom.functions.sql import literal, over, quoted
from macroloom.llm.words import WORD_PATTERN
from macroloom.operators.partitioning import (
    Materialize,
    materialize,
    scratch_tables,
    skew_join,
)
from macroloom.operators.reshape import aggregate, with_columns

# A single aggregation evaluates every midpoint that the next five bisection steps could need.
_BISECTIONS_PER_PASS = 5
_NUM_PASSES = 4

# A null source is treated like any other source, so joins use a non-null key.
_SOURCE_KEY = ["source_key"]
# Sort order of documents within an epoch. ``shelf`` splits the block ranks into 1,024 ranges.
_SORT_COLUMNS = ("shelf", "block_rank", "doc_rank")
_SAMPLE_COLUMNS = ("n_tokens", "epoch", "block", "position", "weight")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy``, as a fraction of the
    entropy of uniform weights, but never so far that a source would be read more than ``max_epochs`` times. The token
    budget is ``budget_share`` times the corpus token count. Blocks hold about ``block_docs`` documents.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    budget_share: float = 1.0
    block_docs: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no more than max_epochs passes over the corpus."
            )
        if not 0 <= self.target_entropy <= 1 or self.block_docs < 1:
            raise ValueError(
                "The target entropy must be from 0 to 1, and a block needs a document at least."
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled, with the input columns and sampling metadata.

    The added columns are ``n_tokens``, ``epoch`` (zero-based), ``block``, ``position`` and the source's ``weight``;
    they replace input columns of the same name. Sorting by ``position`` (0 to 1) interleaves the sources' blocks
    according to their weights. ``tokens`` names a token count column; if omitted, word counts are used. No source
    exceeds its quota, and each falls short of it by less than one document.

    A null source is treated as a separate source. Null or empty texts and null or negative counts have zero tokens and
    are sampled with their block; a source with no tokens is never sampled. Rows with the same ``doc_id`` (null or not),
    ``source`` and ``text`` are sampled together as one document. Texts of any length are counted and sampled whole,
    never truncated to fit a quota. Empty input returns no rows.
    """
    passthrough_columns = [
        f"doc.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in _SAMPLE_COLUMNS
    ]
    return _sample_documents(docs, config, tokens).selectExpr(
        *passthrough_columns, *_SAMPLE_COLUMNS
    )


def resample_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Return the same sample as :func:`mix_sources`, with only the input columns."""
    return _sample_documents(docs, config, tokens).select("doc.*")


def compute_source_weights(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Return ``n_docs``, ``source_tokens``, ``exponent``, ``weight`` and ``quota`` for each ``source`` with tokens."""
    return _with_weights_and_quotas(
        materialize(_aggregate_source_totals(_with_token_counts(docs, tokens))), config
    ).drop(*_SOURCE_KEY)


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, tokens: str | None
) -> DataFrame:
    counted_docs = _with_token_counts(docs, tokens)
    with scratch_tables(docs.sparkSession) as scratch:
        token_counts = scratch(counted_docs.drop("doc"))
        cutoffs = materialize(
            _find_quota_cutoffs(
                token_counts,
                _with_weights_and_quotas(
                    scratch(_aggregate_source_totals(token_counts)), config
                ),
                config,
                scratch,
            )
        )
    # The cutoff table has one row per source. Spark broadcasts it if its file is small, which avoids shuffling text.
    doc_epochs = with_columns(
        skew_join(counted_docs, cutoffs, _SOURCE_KEY, "inner"),
        {"epoch": "explode(sequence(0, last_epoch))"},
    )
    sort_keys = ", ".join(_SORT_COLUMNS)
    cutoff_keys = ", ".join(f"stop_{level}" for level in _SORT_COLUMNS)
    sampled = _with_sort_keys(doc_epochs, config).where(
        f"epoch < last_epoch OR rest > 0 AND array({sort_keys}) < array({cutoff_keys})"
    )
    total_epochs = (
        f"last_epoch + if(rest > 0, {_hash_to_unit_interval('stop_block_rank')}, 0)"
    )
    return with_columns(
        sampled,
        {
            "position": f"(epoch + {_hash_to_unit_interval('block_rank')}) / ({total_epochs})"
        },
    )


def _with_token_counts(docs: DataFrame, tokens: str | None) -> DataFrame:
    count_expr = (
        quoted(tokens) if tokens else f"regexp_count(text, {literal(WORD_PATTERN)})"
    )
    return docs.selectExpr(
        "struct(*) AS doc",
        "string(source) AS source",
        "coalesce(concat('=', string(source)), '') AS source_key",
        "xxhash64(doc_id, text) AS doc_key",
        f"greatest(bigint({count_expr}), 0L) AS n_tokens",
    )


def _aggregate_source_totals(token_counts: DataFrame) -> DataFrame:
    totals = aggregate(
        token_counts,
        [*_SOURCE_KEY, "source"],
        {"n_docs": "count(1)", "source_tokens": "sum(n_tokens)"},
    )
    return totals.where("source_tokens > 0")


def _with_weights_and_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    best = _choose_exponent(sources, config)
    weight = f"power(source_tokens, {literal(best.exponent)}) / {literal(best.mass)}"
    target_tokens = (
        f"bigint(round({weight} * {literal(float(config.budget_share * best.tokens))}))"
    )
    quota = f"least({target_tokens}, floor({literal(float(config.max_epochs))} * source_tokens))"
    return with_columns(
        sources, {"exponent": literal(best.exponent), "weight": weight, "quota": quota}
    )


def _choose_exponent(sources: DataFrame, config: MixtureConfig) -> Row:
    """Bisect for the lowest exponent within the entropy and epoch limits. Both measures rise as the exponent falls."""

    def exceeds_limits(stats: Row) -> bool:
        entropy = (
            math.log(stats.mass) - stats.exponent * stats.weighted_logs / stats.mass
        )
        epochs = (
            config.budget_share
            * stats.tokens
            * stats.smallest ** (stats.exponent - 1)
            / stats.mass
        )
        return (
            max(
                entropy - config.target_entropy * math.log(stats.n_sources),
                epochs - config.max_epochs,
            )
            > 1e-12
        )

    stats_aggs = {
        "mass": "sum(power(source_tokens, exponent))",
        "weighted_logs": "sum(power(source_tokens, exponent) * ln(source_tokens))",
        "tokens": "sum(source_tokens)",
        "smallest": "min(source_tokens)",
        "n_sources": "count(1)",
    }
    best, step, n_intervals = (
        Row(exponent=1.0, mass=1.0, tokens=0),
        1.0,
        2**_BISECTIONS_PER_PASS,
    )
    for _ in range(_NUM_PASSES):
        step /= n_intervals
        exponents = [
            best.exponent - n * step
            for n in range(n_intervals + 1)
            if best.exponent >= n * step
        ]
        candidates = with_columns(
            sources,
            {"exponent": f"explode(array({', '.join(map(literal, exponents))}))"},
        )
        for stats in sorted(
            aggregate(candidates, ["exponent"], stats_aggs).collect(), reverse=True
        ):
            if stats.exponent < best.exponent and exceeds_limits(stats):
                break
            best = stats
    return best


def _find_quota_cutoffs(
    token_counts: DataFrame,
    sources: DataFrame,
    config: MixtureConfig,
    scratch: Materialize,
) -> DataFrame:
    """For each source, find the first document in ``last_epoch`` that does not fit the remaining quota (``rest``).

    The search narrows from rank range (``shelf``) to block to document, so each running total covers only one level.
    """
    cutoffs = sources.selectExpr(
        *_SOURCE_KEY,
        "weight",
        f"ceil(n_docs / {config.block_docs}) AS n_blocks",
        "int(quota DIV source_tokens) AS last_epoch",
        "quota % source_tokens AS rest",
        "quota % source_tokens AS unspent",
    )
    for depth, level in enumerate(_SORT_COLUMNS):
        ranked = _with_sort_keys(
            with_columns(
                skew_join(token_counts, cutoffs, _SOURCE_KEY, "inner"),
                {"epoch": "last_epoch"},
            ),
            config,
        )
        in_range = ranked.where(
            " AND ".join(
                [
                    "true",
                    *(f"{parent} = stop_{parent}" for parent in _SORT_COLUMNS[:depth]),
                ]
            )
        )
        level_totals = aggregate(
            in_range, [*cutoffs.columns, level], {"unit_tokens": "sum(n_tokens)"}
        )
        running_totals = with_columns(
            level_totals,
            {"before": f"sum(unit_tokens) {over(_SOURCE_KEY, level)} - unit_tokens"},
        )
        level_cutoffs = with_columns(
            running_totals, {"unspent": "unspent - before"}
        ).where("unspent >= 0 AND unspent < unit_tokens")
        cutoffs = scratch(
            level_cutoffs.selectExpr(*cutoffs.columns, f"{level} AS stop_{level}")
        )
    return cutoffs


def _with_sort_keys(doc_epochs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each document's ``block`` and its sort keys within the ``epoch``."""
    with_blocks = with_columns(
        doc_epochs, {"block": f"pmod(xxhash64({config.seed}, doc_key), n_blocks)"}
    )
    block_rank = f"xxhash64({config.seed}, source_key, epoch, block)"
    sort_exprs = (
        f"shiftright({block_rank}, 54)",
        block_rank,
        f"xxhash64({config.seed}, epoch, doc_key)",
    )
    return with_columns(with_blocks, dict(zip(_SORT_COLUMNS, sort_exprs)))


def _hash_to_unit_interval(hash_expr: str) -> str:
    """Return a SQL expression that maps a signed 64-bit hash to the range 0 to 1."""
    return f"({hash_expr} / {literal(2.0**64)} + 0.5D)"
