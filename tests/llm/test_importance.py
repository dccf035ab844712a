import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.importance import (
    SamplingConfig,
    fit_importance,
    rank_by_importance,
    resample_to_target,
    score_importance,
)
from macroloom.llm.ngrams import NgramHasher
from macroloom.llm.queries import importance_ranks
from macroloom.llm.radix_sort import SortKey, rank_by_radix_sort
from macroloom.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    sort_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, table_rows, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TARGET_DOCUMENTS = [(n, generate_prose(n, 60, "de")) for n in range(30)] + [(30, None)]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def hash_ngrams(text, max_n=2, n_buckets=10_000):
    words = tokenize_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def brute_force(docs, target_texts, percent=25):
    corpus_counts = Counter(
        bucket for _, text, *_ in docs for bucket in hash_ngrams(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    rows, eligible = [], []
    for doc_id, text, *_ in docs:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // len(features) if features else 0
        noise = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        rows.append([doc_id, len(features), weight, score, None])
        eligible += rows[-1:] * (len(tokenize_words(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[-1] = rank
    return sort_rows(rows)


@given(
    st.lists(
        st.text("aZ09 .\x00_é😀\xa0") | st.just("long" * 300 + " word"), min_size=1
    ),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_combined_checksums_match_crc32_of_joined_words(texts, max_n):
    actual = NgramHasher(max_n, 2**22).of(
        TokenizedTexts.alphanumeric(pa.array(["skipped", *texts])[1:])
    )
    expected = [
        (bucket, n)
        for n, text in enumerate(texts)
        for bucket in hash_ngrams(text, max_n, 2**22)
    ]
    assert sorted(pair for ngrams in actual for pair in zip(*ngrams)) == sorted(
        expected
    )


def test_corpus_ranks_match_brute_force(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in table_rows(corpus_dir, "documents")]
    target = [row["text"] for row in table_rows(corpus_dir, "benchmark")]
    assert collect_tuples(
        importance_ranks(spark, corpus_dir), *RESULT_COLUMNS
    ) == brute_force(docs, target)


@pytest.mark.parametrize(
    "target", [TARGET_DOCUMENTS, []], ids=["a target", "an empty target"]
)
def test_edge_cases_match_brute_force(spark, target):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "word " * 19), (21, "word," * 20)]
    docs = with_clashing_columns(documents(spark, rows))
    model = fit_importance(docs, documents(spark, target))
    expected = brute_force(rows, [text for _, text in target], percent=100)
    assert (
        collect_tuples(
            rank_by_importance(docs, model, SamplingConfig(percent=100)),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert collect_tuples(score_importance(docs, model), *RESULT_COLUMNS[:-1]) == [
        row[:-1] for row in expected
    ]


def test_resampling_preserves_schema_and_favors_target_distribution(spark):
    rows = [
        (n, generate_prose(100 + n, 50, lang), lang)
        for n, lang in enumerate(["en", "en", "en", "de"] * 50)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sampled_df = resample_to_target(
        docs, fit_importance(docs, documents(spark, TARGET_DOCUMENTS))
    )
    assert sampled_df.dtypes == docs.dtypes
    assert collect_tuples(sampled_df, "doc_id") == [
        row[:1]
        for row in brute_force(rows, [text for _, text in TARGET_DOCUMENTS])
        if row[-1]
    ]
    assert sampled_df.where("lang = 'de'").count() > 1.5 * sampled_df.count() / 4


@pytest.mark.parametrize(
    "rows", [[], [(1, "too short")]], ids=["no rows", "none eligible"]
)
def test_handles_input_without_eligible_documents(spark, rows):
    docs = documents(spark, rows)
    assert collect_tuples(
        rank_by_importance(docs, fit_importance(docs, docs)), *RESULT_COLUMNS
    ) == brute_force(rows, ["too short"])


def test_radix_sort_handles_extreme_values_nulls_and_skewed_keys(
    spark, large_input_plans
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([5, 5, 5, -3, 0, None]),
            rng.choice([-(2**63), 2**63 - 1, None, n, -n]),
        )
        for n in range(120)
    ]
    ranked_df = rank_by_radix_sort(
        make_df(spark, "a int, b bigint", rows).repartition(3),
        [SortKey("a", True), SortKey("b")],
    )
    expected = sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is None, row[1])
    )
    assert collect_tuples(ranked_df, "rank", "a", "b") == [
        (rank, *row) for rank, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("key", ["id * 7 % 11", "4"])
def test_radix_sort_is_stable(spark, large_input_plans, key):
    df = spark.range(0, 90, 1, 4).selectExpr(
        "id AS position", f"{key} AS digit", "'replaced' AS rank"
    )
    ranked_df = rank_by_radix_sort(df, [SortKey("digit")], digit_bits=2)
    assert [
        row[1:] for row in collect_tuples(ranked_df, "rank", "digit", "position")
    ] == collect_tuples(df, "digit", "position")
