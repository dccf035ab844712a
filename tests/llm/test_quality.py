import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from macroloom.llm.quality import (
    LabelModel,
    LabelingRule,
    score_quality,
    compute_text_signals,
)
from macroloom.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, table_rows, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def test_counts_and_verdicts_on_labelled_dataset(spark, labelled_dir):
    verdicts_df = quality_verdicts(spark, labelled_dir)
    assert collect_tuples(verdicts_df, *BASE_COLUMNS) == [
        brute_force(*row.values()) for row in table_rows(labelled_dir, "documents")
    ]
    predictions = dict(
        collect_tuples(verdicts_df.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = table_rows(labelled_dir, "labels")
    is_correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_edge_case_rows_and_base_filter_thresholds(spark):
    def make_unique_words(n, prefix):
        return " ".join(f"{prefix}{i}" for i in range(n))

    repeated_text = f"{make_unique_words(25, 'a')} {make_unique_words(25, 'a')}"
    texts = [
        make_unique_words(49, "a"),
        make_unique_words(50, "a"),
        f"{repeated_text} {make_unique_words(50, 'b')}",
        f"{repeated_text} {make_unique_words(49, 'b')}",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (99, "a\n \n \na\r\na\n"),
        *enumerate(texts, start=100),
    ]
    verdicts_df = score_quality(with_clashing_columns(documents(spark, rows)))
    assert collect_tuples(verdicts_df, *BASE_COLUMNS) == sort_rows(
        brute_force(*row) for row in rows
    )
    assert collect_tuples(
        verdicts_df.where("doc_id >= 100 AND NOT base_failed"), "doc_id"
    ) == [(101,), (102,)]
    assert (
        verdicts_df.where("base_failed AND kept OR NOT p_good BETWEEN 0 AND 1").count()
        == 0
    )


def test_keeps_clean_corpus_and_tolerates_one_failed_rule(spark):
    rows = [
        (n, generate_prose(n, 60 + 3 * n, "de" if n % 3 == 0 else "en"))
        for n in range(300)
    ]
    rows.append((300, generate_prose(300, 400) + "\nRefrain.\nRefrain.\nRefrain."))
    verdicts_df = score_quality(documents(spark, rows))
    assert verdicts_df.where("NOT kept").count() == 0
    assert verdicts_df.where("doc_id = 300").first().votes.count(-1) == 1


def test_posterior_matches_bayes_rule_for_all_vote_patterns(spark):
    probs_given_good = ((0.1, 0.2, 0.7), (0.05, 0.9, 0.05))
    probs_given_bad = ((0.6, 0.3, 0.1), (0.5, 0.48, 0.02))
    patterns = list(product([-1, 0, 1], repeat=2))
    joint_good, joint_bad = (
        [
            prior * math.prod(probs[vote + 1] for probs, vote in zip(rule_probs, votes))
            for votes in patterns
        ]
        for prior, rule_probs in ((0.8, probs_given_good), (0.2, probs_given_bad))
    )
    votes_df = make_df(spark, "votes array<int>", [(votes,) for votes in patterns])
    actual = [
        p_good
        for _, p_good in collect_tuples(
            votes_df,
            "votes",
            LabelModel(0.8, probs_given_good, probs_given_bad).posterior("votes"),
        )
    ]
    assert actual == pytest.approx([p / (p + q) for p, q in zip(joint_good, joint_bad)])


def test_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    votes = [
        tuple(rng.choices([label, -label, 0], [a, 1 - a, 0.4])[0] for a in accuracies)
        for label in true_labels
    ]
    model = LabelModel.fit(
        Counter(votes), [LabelingRule("any", "x", "y")] * len(accuracies)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = (
        compute_text_signals(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Exchange", plan.toString())


def test_empty_input(spark):
    assert score_quality(documents(spark, [])).count() == 0
