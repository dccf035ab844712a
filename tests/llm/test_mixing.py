import math
import random
import re
from collections import Counter

import pytest

from macroloom.llm.mixing import (
    MixtureConfig,
    mix_sources,
    resample_sources,
    compute_source_weights,
)
from macroloom.llm.queries import source_mixture
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import table_rows, collect_tuples

SOURCE_SIZES = {"crawl": 3000, "books": 500, "code": 150, None: 60}
MAX_DOC_TOKENS = 40
_rng = random.Random(0)
_sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (n, "w " * _rng.randint(0, MAX_DOC_TOKENS), "en", source)
    for n, source in enumerate(_sources)
]
TOKENS_BY_SOURCE = {
    source: sum(len(row[1]) // 2 for row in ROWS if row[3] == source)
    for source in SOURCE_SIZES
}


def expected_weights(exponent):
    return {
        source: tokens**exponent / sum(t**exponent for t in TOKENS_BY_SOURCE.values())
        for source, tokens in TOKENS_BY_SOURCE.items()
    }


def test_exponent_achieves_target_entropy(spark):
    plan = compute_source_weights(
        documents(spark, ROWS), MixtureConfig(target_entropy=0.8, max_epochs=100)
    ).collect()
    assert {row.source: row.weight for row in plan} == pytest.approx(
        expected_weights(plan[0].exponent)
    )
    assert -sum(
        row.weight * math.log(row.weight, len(SOURCE_SIZES)) for row in plan
    ) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    plan = compute_source_weights(
        documents(spark, ROWS), MixtureConfig(target_entropy=1, max_epochs=3)
    ).collect()
    assert max(
        row.weight * sum(TOKENS_BY_SOURCE.values()) / row.source_tokens for row in plan
    ) == pytest.approx(3, abs=1e-4)


@pytest.mark.parametrize("target_entropy, exponent", [(0.1, 1.0), (1, 0.0)])
def test_exponent_is_clamped_between_0_and_1(spark, target_entropy, exponent):
    assert (
        compute_source_weights(
            documents(spark, ROWS), MixtureConfig(target_entropy, max_epochs=100)
        )
        .first()
        .exponent
        == exponent
    )


def test_sampling_fills_each_quota_with_whole_blocks(spark):
    config = MixtureConfig(
        target_entropy=0.9, max_epochs=3.5, budget_share=0.8, block_docs=4
    )
    samples = mix_sources(documents(spark, ROWS), config).collect()
    for plan in compute_source_weights(documents(spark, ROWS), config).collect():
        source_samples = [sample for sample in samples if sample.source == plan.source]
        assert (
            plan.quota - MAX_DOC_TOKENS
            < sum(sample.n_tokens for sample in source_samples)
            <= plan.quota
        )
        doc_counts, epochs = (
            Counter(sample.doc_id for sample in source_samples),
            plan.quota // plan.source_tokens,
        )
        assert {doc_counts[row[0]] for row in ROWS if row[3] == plan.source} <= {
            epochs,
            epochs + 1,
        }
        assert len({(sample.epoch, sample.block) for sample in source_samples}) == len(
            {sample.position for sample in source_samples}
        )
    assert all(0 <= sample.position <= 1 for sample in samples)
    assert sum(sample.position < 0.5 for sample in samples) == pytest.approx(
        len(samples) / 2, rel=0.15
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_samples(n_partitions, seed):
        return collect_tuples(
            mix_sources(documents(spark, ROWS, n_partitions), MixtureConfig(seed=seed)),
            "doc_id",
            "epoch",
        )

    assert (
        collect_samples(2, seed=0)
        == collect_samples(9, seed=0)
        != collect_samples(9, seed=1)
    )


def test_natural_mixture_returns_edge_case_rows_unchanged(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (99, " ", "en", "no tokens")])
    )
    sampled_df = resample_sources(docs, MixtureConfig(target_entropy=0))
    assert sampled_df.dtypes == docs.dtypes
    assert collect_tuples(sampled_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )


def test_token_count_column_overrides_word_count(spark):
    docs = documents(
        spark, [(1, "a", "en", "s"), (2, "b", "en", "s"), (3, None, "en", "s")]
    )
    docs_with_counts = with_clashing_columns(docs).selectExpr(
        "*", "array(7, -1, NULL)[doc_id - 1] AS size"
    )
    sampled_df = mix_sources(
        docs_with_counts, MixtureConfig(budget_share=2), tokens="size"
    )
    assert collect_tuples(sampled_df, "doc_id", "n_tokens", "epoch") == [
        (n, 7 * (n == 1), e) for n in (1, 2, 3) for e in (0, 1)
    ]


def test_corpus_mixture_fits_budget_and_avoids_python_udfs(spark, corpus_dir):
    mixture_df = source_mixture(spark, corpus_dir)
    budget = sum(
        len(split_words(row["text"])) for row in table_rows(corpus_dir, "documents")
    )
    assert (
        0.8 * budget < sum(sample.n_tokens for sample in mixture_df.collect()) <= budget
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD",
        mixture_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_nearly_balanced_sources_get_uniform_weights(spark, data_root):
    samples = source_mixture(spark, str(data_root / "sf0.1")).collect()
    weights = {sample.source: sample.weight for sample in samples}
    assert list(weights.values()) == pytest.approx([1 / len(weights)] * len(weights))
    assert {sample.epoch for sample in samples} == {0, 1}


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(max_epochs=1, budget_share=1.5)


def test_sampling_matches_sequential_scan_of_source_permutations(spark):
    docs = documents(spark, ROWS)
    config = MixtureConfig(target_entropy=0.8, max_epochs=4, block_docs=50, seed=3)
    block_count_cases = " ".join(
        f"WHEN '{source or ''}' THEN {math.ceil(size / 50)}L"
        for source, size in SOURCE_SIZES.items()
    )
    doc_key = "xxhash64(doc_id, text)"
    source_key = "coalesce(concat('=', source), '')"
    block_expr = f"pmod(xxhash64(3, {doc_key}), CASE coalesce(source, '') {block_count_cases} END)"
    sort_keys = (
        "epoch",
        f"xxhash64(3, {source_key}, epoch, {block_expr})",
        f"xxhash64(3, epoch, {doc_key})",
    )
    weights = expected_weights(compute_source_weights(docs, config).first().exponent)
    remaining_quota = {
        source: round(weights[source] * sum(TOKENS_BY_SOURCE.values()))
        for source in SOURCE_SIZES
    }
    expected = []
    for epoch, *_, doc_id in collect_tuples(
        docs.selectExpr("*", "explode(sequence(0, 4)) AS epoch"), *sort_keys, "doc_id"
    ):
        _, text, _, source = ROWS[doc_id]
        remaining_quota[source] -= len(split_words(text))
        expected += [(doc_id, epoch)] * (remaining_quota[source] >= 0 and text != "")
    assert collect_tuples(
        mix_sources(docs, config).where("text != ''"), "doc_id", "epoch"
    ) == sorted(expected)
