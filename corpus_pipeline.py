"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared work directory
and read back as the next stage's input. Every stage except the last is a filter: it returns a subset of the input rows
unchanged and preserves all columns, regardless of their names. Empty input produces empty output at every stage, and
texts are never truncated. Only the two deduplication stages drop duplicates; the others evaluate rows independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.llm.exact_dedup import drop_exact_copies
from macroloom.llm.language import filter_by_language, train_language_model
from macroloom.llm.mixing import MixtureConfig, resample_sources
from macroloom.llm.near_dedup import drop_near_copies
from macroloom.llm.packing import pack_pieces
from macroloom.llm.queries import (
    LANGUAGE_VOCABULARY,
    tokenize_with_checksums,
    read_corpus_table,
)
from macroloom.llm.tokens import resolve_tokenizer_path
from macroloom.operators.partitioning import scratch_tables

# Mixing follows deduplication, so nothing is upsampled. 10% of the words are dropped to balance the sources.
MIXTURE = MixtureConfig(target_entropy=1.0, max_epochs=1.0, budget_share=0.9)

# By default Spark sends Python Arrow batches of up to 64 MB, and both the JVM and Python hold several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# Executor heaps are fully grown by the last stage, so tokenization has less memory than when it runs standalone.
WORD_CACHE_SIZE = 100_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on documents with a ``lang`` label and keep texts likely to be in a known language.

    Drops null texts, texts without letters and texts in a script or language not seen in training. A null ``lang`` does
    not cause a row to be dropped. If no document is labelled, there is no training data and every text containing a
    letter is kept. Texts that tie between two languages are kept.
    """
    _set_default_batch_size(spark)
    return filter_by_language(
        docs, train_language_model(docs, resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest ``doc_id``. Null is treated as empty."""
    _set_default_batch_size(spark)
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one row per cluster, with the smallest ``doc_id``.

    Null texts and texts without words never match and are always kept.
    """
    _set_default_batch_size(spark)
    return drop_near_copies(docs, shingle_words=5, percent=80)


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the larger sources according to ``MIXTURE``, without replacement. A null source is its own group."""
    return resample_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum and its position in a 4,096-token sequence.

    A null or empty text yields a single chunk containing only the end-of-document id.
    """
    _set_default_batch_size(spark)
    return pack_pieces(tokenize_with_checksums(docs, cached_words=WORD_CACHE_SIZE))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", level_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of an input directory.

    Intermediate tables are deleted and the session config is restored on exit. The returned DataFrame reads the token
    ids from where the last stage materialized them.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    batch_size_was_set = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        with scratch_tables(spark) as materialize:
            for _, stage in filter_stages:
                docs = materialize(stage(spark, docs, sf_dir))
            return last_stage(spark, docs, sf_dir)
    finally:
        if not batch_size_was_set:
            spark.conf.unset(BATCH_SETTING)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It must stay set after a stage returns, as evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
