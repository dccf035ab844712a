"""Importance resampling towards a target distribution (Xie et al. 2023).

The first scan counts hashed n-grams in the corpus and the target, giving one log probability ratio per bucket. A second
scan looks up those ratios for each document's features. Adding Gumbel noise makes the top scores a weighted sample
without replacement, and a radix sort ranks them. The texts are never shuffled.

Log values are stored as fixed-point integers (thousandths), so results are reproducible across machines and
partitionings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.llm.frames import with_struct_fields
from macroloom.llm.ngrams import NgramHasher
from macroloom.llm.pinned import IndexedRows
from macroloom.llm.radix_sort import SortKey, rank_by_radix_sort
from macroloom.llm.words import TokenizedTexts, slices, make_text_udf, whole_text
from macroloom.operators.partitioning import materialize
from macroloom.operators.reshape import aggregate, with_columns, union_all
from macroloom.session import run_concurrently

UNITS_PER_NAT = 1000
# The log ratios are held on the driver and sent to every task, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Target-to-corpus log probability ratios (``gains``) for each hash bucket of ``features``."""

    features: NgramHasher
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count, feature count and mean log ratio (rounded down) for each text."""
        tokens = TokenizedTexts.alphanumeric(texts)
        n_features = np.zeros(len(texts), np.int64)
        log_ratio_sums = np.zeros(len(texts), np.int64)
        for buckets, text_indices in self.features.of(tokens):
            n_features += np.bincount(text_indices, minlength=len(texts))
            np.add.at(log_ratio_sums, text_indices, self.gains[buckets])
        return tokens.counts, n_features, log_ratio_sums // np.maximum(n_features, 1)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` percent (rounded down) of the documents with at least ``least_words`` words."""

    percent: int = 25
    least_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("A draw takes 0 to 100 percent.")


def fit_importance(
    docs: DataFrame, target: DataFrame, features: NgramHasher = NgramHasher()
) -> ImportanceModel:
    """Fit log probability ratios from the ``text`` feature counts of both DataFrames, using add-one smoothing.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII lowercasing applied. Null texts have no
    features, duplicate rows are counted each time, and an empty DataFrame is treated as a uniform distribution.
    """
    if features.longest < 1 or not 0 < features.n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"Features need a word at least, and 1 to {MAX_BUCKETS} buckets."
        )
    count_jobs = (
        partial(_count_features_by_bucket, df, features) for df in (docs, target)
    )
    corpus_counts, target_counts = (
        counts + 1.0 for counts in run_concurrently(docs.sparkSession, *count_jobs)
    )
    log_ratios = np.floor(
        UNITS_PER_NAT
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    )
    return ImportanceModel(features, log_ratios.astype(np.int64))


def score_importance(
    docs: DataFrame, model: ImportanceModel, seed: int = SamplingConfig.seed
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` (the mean log ratio) and ``score`` (the weight plus Gumbel noise).

    The noise is derived from a hash of ``seed`` and ``doc_id``, so duplicate rows get the same score. A null ID is
    treated as an empty string. Null texts and texts with no words have weight 0. Texts are scored in full, regardless
    of length. Existing columns with the same names are overwritten.
    """
    weighted_df = with_struct_fields(
        docs,
        make_text_udf(model.weigh, "n_words bigint, n_features bigint, weight bigint")(
            "text"
        ),
    )
    digest_expr = f"sha2(concat('{int(seed)}:', coalesce(string(doc_id), '')), 256)"
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}D"
    return with_columns(
        weighted_df,
        {"score": f"weight + floor(-{UNITS_PER_NAT} * ln(-ln({uniform_expr})))"},
    )


def rank_by_importance(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, the :func:`score_importance` columns and ``rank`` (null if not sampled) for every input row.

    Ranks start at 1 in descending score order. Ties are broken by ascending ``doc_id``, nulls last. Rows with the same
    score and ID still get distinct ranks. Other columns are ignored, and empty input returns no rows.
    """
    return _rank_scores(
        score_importance(docs.select("doc_id", "text"), model, config.seed).drop(
            "text"
        ),
        config,
    )


def resample_to_target(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance`, with all columns, filtering within each partition."""
    indexed = IndexedRows(docs, ["doc_id", "text"])
    scores_df = score_importance(
        indexed.rows.select("place", "row.doc_id", "row.text"), model, config.seed
    ).drop("text")
    return indexed.where(
        _rank_scores(scores_df, config).selectExpr("place", "rank IS NOT NULL AS flag")
    ).select("row.*")


def _count_features_by_bucket(docs: DataFrame, features: NgramHasher) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task emits one partial count per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slices(batch["text"])
        ):
            for buckets, _ in features.of(TokenizedTexts.alphanumeric(texts)):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n_features": counts[counts > 0]}
        )

    partial_counts = docs.select(whole_text("text").alias("text")).mapInArrow(
        count_partition, "bucket bigint, n_features bigint"
    )
    bucket_counts = aggregate(
        partial_counts, ["bucket"], {"n_features": "sum(n_features)"}
    ).toArrow()
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n_features"].to_numpy()
    return totals


def _rank_scores(scores_df: DataFrame, config: SamplingConfig) -> DataFrame:
    scores_df = materialize(scores_df)
    is_eligible = f"n_words >= {config.least_words}"
    ranked_df = rank_by_radix_sort(
        scores_df.where(is_eligible),
        [SortKey("score", descending=True), SortKey("doc_id")],
    )
    sample_ranks_df = with_columns(
        ranked_df,
        {
            "rank": f"if(rank <= {config.percent * ranked_df.count() // 100}, rank, NULL)"
        },
    )
    return union_all(sample_ranks_df, scores_df.where(f"NOT {is_eligible}"))
