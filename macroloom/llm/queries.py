"""Entry points that run each corpus operator on a full table from an input directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import alias_expressions, is_in
from macroloom.llm.exact_dedup import find_exact_duplicates
from macroloom.llm.extraction import (
    extract_main_text,
    load_seed_blocks,
    train_block_classifier,
)
from macroloom.llm.importance import fit_importance, rank_by_importance
from macroloom.llm.jaccard_join import JaccardJoinConfig, find_jaccard_components
from macroloom.llm.language import identify_language, train_language_model
from macroloom.llm.licenses import scan_licenses
from macroloom.llm.mixing import MixtureConfig, mix_sources
from macroloom.llm.near_dedup import find_near_duplicates
from macroloom.llm.packing import pack_pieces, tokenize_and_split
from macroloom.llm.quality import score_quality
from macroloom.llm.tokens import resolve_tokenizer_path
from macroloom.llm.toxicity import score_toxicity, train_toxicity_model
from macroloom.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    load_seed_urls,
    train_url_model,
)
from macroloom.operators.reshape import with_columns

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, percent=85
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning each piece's position and token ID checksum."""
    return pack_pieces(
        tokenize_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None, **options: int
) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer, adding an ``ids_crc32`` checksum of ``ids``."""
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        **options,
    )
    return with_columns(pieces, {"ids_crc32": "crc32(ids)"})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using labeling rules whose accuracies are estimated from the corpus itself."""
    return score_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_good"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to the classifier."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        train_url_model(load_seed_urls(spark)),
        URL_RULES,
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "p_block")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_block_classifier(load_seed_blocks(spark))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and identify the group's canonical document."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same word count, balancing sources as far as a two-epoch cap per source allows."""
    sampled = mix_sources(
        read_corpus_table(spark, data_dir), MixtureConfig(target_entropy=1.0)
    )
    return sampled.select(
        "doc_id", "source", "n_tokens", "epoch", "block", "position", "weight"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices: positions of exact base phrase matches, plus all labels and spans."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    with_base_matches = with_columns(
        scanned,
        {
            "base": f"filter(notices, n -> n.edits = 0 AND {is_in('n.phrase', BASE_PHRASES)})"
        },
    )
    summary_exprs = {
        "n_base": "bigint(size(base))",
        "first_word": "array_min(base.first_word)",
        "last_word": "array_max(base.first_word)",
        "base_labels": "array_join(array_sort(array_distinct(base.label)), ',')",
        "labels": "array_join(array_sort(array_distinct(notices.label)), ',')",
        "score": "coalesce(array_max(notices.similarity), 0D)",
    }
    return with_base_matches.selectExpr(
        "doc_id",
        "n_words",
        *alias_expressions(summary_exprs),
        "to_json(notices) AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(f"NOT {held_out}")
    )
    output_exprs = {
        "held_out": held_out,
        "score": "score",
        "predicted": f"int(score >= {TOXICITY_THRESHOLD}D)",
    }
    return score_toxicity(docs, model).selectExpr(
        "doc_id", *alias_expressions(output_exprs), "size(hits) AS n_hits"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    model = train_language_model(
        docs.where(f"NOT {held_out}"),
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir),
    )
    return identify_language(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of an exact Jaccard join at 90% on three-word shingles."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir),
        JaccardJoinConfig(shingle_words=3, percent=90),
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts, and rank the 25% selected by weighted sampling."""
    docs = read_corpus_table(spark, data_dir)
    ranked = rank_by_importance(
        docs, fit_importance(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def _is_in_fold(fold: int, of: int) -> str:
    """Build a predicate for whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null IDs match no fold."""
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
