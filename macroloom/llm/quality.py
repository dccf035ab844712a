"""Score document quality with weak supervision, using only Spark SQL.

Each labeling rule votes good, votes bad or abstains. No ground truth is needed: expectation-maximisation (EM) estimates
each rule's vote distribution on good and bad documents from rule agreement across the corpus (Dawid and Skene 1979).
Documents are scored by their posterior probability of being good, so one failed rule does not force a rejection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from macroloom.functions.sql import constant_at, literal, alias_expressions, is_in
from macroloom.llm.words import WORD_PATTERN
from macroloom.operators.partitioning import materialize
from macroloom.operators.reshape import with_columns, with_columns_evaluated_once

BAD, ABSTAIN, GOOD = -1, 0, 1
Votes = tuple[int, ...]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Bounds the vote pattern table used to fit the model, which has at most 3 ** rules rows.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on be by "
    "der die und den von zu das mit sich des auf für ist nicht ein eine "
    "de la le et les un une du en que qui dans pour est "
    "el y los del se las por con no una su para"
).split()


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the columns of :func:`compute_text_signals`. The rule abstains when neither matches."""

    name: str
    bad: str = "false"
    good: str = "false"


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabelingRule(
        "stop_words",
        "n_stop_words < 0.03 * n_words",
        "n_stop_words BETWEEN 0.1 * n_words AND 0.6 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    LabelingRule(
        "sentences",
        "n_sentences < 0.005 * n_words",
        "n_sentences BETWEEN 0.02 * n_words AND 0.3 * n_words",
    ),
    LabelingRule("shouting", "n_capital_words > 0.3 * n_words"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("repeated_words", "n_repeat_words > 0.3 * n_words"),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents and each rule's (bad, abstain, good) vote probabilities for each class."""

    good_share: float
    on_good: tuple[tuple[float, ...], ...]
    on_bad: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[Votes, int],
        rules: Sequence[LabelingRule],
        iterations: int = 100,
    ) -> LabelModel:
        """Fit the model with EM on document counts per vote pattern, initialised from a soft majority vote."""
        posteriors = {
            votes: _sigmoid(2 * sum(votes)) for votes in sorted(pattern_counts)
        }
        for _ in range(iterations):
            model = cls._most_likely(pattern_counts, posteriors, rules)
            previous, posteriors = posteriors, model._posteriors(posteriors)
            if all(
                abs(posteriors[votes] - previous[votes]) < 1e-6 for votes in posteriors
            ):
                break
        return model

    @property
    def accuracies(self) -> list[float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * on_good[2] + p_bad * on_bad[0])
            / (p_good * (1 - on_good[1]) + p_bad * (1 - on_bad[1]))
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    @property
    def evidence(self) -> list[tuple[float, float, float]]:
        """Each rule's (bad, abstain, good) log-likelihood ratios, clamped so no vote favours the opposite class."""
        log_ratios = (
            [math.log(p / q) for p, q in zip(*vote_probs)]
            for vote_probs in zip(self.on_good, self.on_bad)
        )
        return [
            (min(bad, 0.0), abstain, max(good, 0.0))
            for bad, abstain, good in log_ratios
        ]

    def posterior(self, votes_col: str) -> str:
        """Build a SQL expression for the probability that a document is good, given its array of votes."""
        terms = (
            constant_at(weights, f"{votes_col}[{rule_idx}] + 1")
            for rule_idx, weights in enumerate(self.evidence)
        )
        return f"1 / (1 + exp(-({' + '.join([literal(self._prior_odds), *terms])})))"

    @property
    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _posteriors(self, patterns: Sequence[Votes]) -> dict[Votes, float]:
        prior, evidence = self._prior_odds, self.evidence
        return {
            votes: _sigmoid(
                prior + sum(e[vote + 1] for e, vote in zip(evidence, votes))
            )
            for votes in patterns
        }

    @classmethod
    def _most_likely(
        cls,
        pattern_counts: Mapping[Votes, int],
        posteriors: Mapping[Votes, float],
        rules: Sequence[LabelingRule],
    ) -> LabelModel:
        """Run the maximisation step of EM.

        Each class is smoothed with a pseudocount of 2 plus 1% of the corpus size, assuming mostly accurate rules.
        Without this prior, a corpus with no bad documents would be split on differences unrelated to quality.
        """
        pseudocount = 2 + sum(pattern_counts.values()) / 100
        on_good, on_bad = (
            [_expected_vote_counts(rule, label, pseudocount) for rule in rules]
            for label in (GOOD, BAD)
        )
        for votes, p_good in posteriors.items():
            for rule_idx, vote in enumerate(votes):
                on_good[rule_idx][vote + 1] += pattern_counts[votes] * p_good
                on_bad[rule_idx][vote + 1] += pattern_counts[votes] * (1 - p_good)
        n_good, n_bad = sum(on_good[0]), sum(on_bad[0])
        return cls(
            n_good / (n_good + n_bad),
            tuple(tuple(n / n_good for n in counts) for counts in on_good),
            tuple(tuple(n / n_bad for n in counts) for counts in on_bad),
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's :func:`compute_text_signals` columns, ``base_failed``, ``votes``, ``p_good`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEATED_PERCENT`` percent
    of their words in repeated trigrams. The label model is fitted on the remaining documents, which are ``kept`` if
    ``p_good`` is at least ``min_probability``.

    Null text is treated as empty: all its counts are 0 and it fails the base filter. Texts are never truncated. Null
    and duplicate IDs are passed through, and each duplicate row counts towards the fit. Other columns are ignored, and
    empty input returns no rows.
    """
    votes_df = materialize(apply_labeling_rules(docs, rules))
    scored = with_columns(
        votes_df, {"p_good": fit_label_model(votes_df, rules).posterior("votes")}
    )
    return with_columns(
        scored, {"kept": f"NOT base_failed AND p_good >= {literal(min_probability)}"}
    )


def apply_labeling_rules(
    docs: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> DataFrame:
    """Return each document's text signals, ``base_failed`` flag and array of ``votes`` in rule order."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    vote_exprs = (
        f"CASE WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD} ELSE {ABSTAIN} END"
        for rule in rules
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_columns(
        compute_text_signals(docs),
        {"base_failed": failed_expr, "votes": f"array({', '.join(vote_exprs)})"},
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    """Fit the label model on documents that pass the base filter. Only one count per vote pattern is collected."""
    pattern_counts = (
        votes_df.where("NOT base_failed").groupBy("votes").count().collect()
    )
    return LabelModel.fit(
        {tuple(votes): n_docs for votes, n_docs in pattern_counts}, rules
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the labeling rules, computed in one scan without a shuffle.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``. ``n_lines`` counts
    lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by a word trigram that occurs more than once.
    """
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    split_exprs = {
        "words": f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)",
        "lines": f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    }
    with_keys = with_columns_evaluated_once(
        with_columns_evaluated_once(texts, split_exprs), {"keys": _window_keys("words")}
    )
    with_windows = with_columns_evaluated_once(
        with_keys, {"windows": _candidate_duplicate_windows("words", "keys")}
    )
    signals = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("windows"),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_stop_words": f"size(filter(words, word -> {_is_stop_word('word')}))",
        "n_plain_words": _count_matches(
            r"(?<!\S)[(\"“„«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?[)\"”“»]?[.,]?(?!\S)"
        ),
        "n_capital_words": _count_matches(r"\p{Lu}{2,}+(?!\p{Ll})"),
        "n_sentences": _count_matches(r"[.!?](?<![.!?]{2})(?!\S)"),
    }
    return with_windows.selectExpr(
        "doc_id",
        *alias_expressions({name: f"bigint({expr})" for name, expr in signals.items()}),
    )


def _count_matches(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _is_stop_word(word: str) -> str:
    """Build a stop word predicate. Prefilter by hash, as Spark looks up numbers in a hash set but strings in a tree."""
    hashes = ", ".join(f"hash({literal(stop_word)})" for stop_word in STOP_WORDS)
    return f"hash({word}) IN ({hashes}) AND {is_in(word, STOP_WORDS)}"


def _window_keys(words: str) -> str:
    """Pack each trigram's hash (high bits) and start (low bits) into a bigint, which sorts far faster than a string."""
    key_expr = (
        f"shiftleft(bigint(hash(word, {words}[at + 1], {words}[at + 2])), 32) | at"
    )
    return f"sort_array(transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (word, at) -> {key_expr}))"


def _candidate_duplicate_windows(words: str, keys: str) -> str:
    """Select the ``words`` and ``start`` of trigrams with a duplicate hash, sorted so equal trigrams are adjacent."""
    same_hash = " OR ".join(
        f"shiftright(key ^ get({keys}, at {offset}), 32) = 0"
        for offset in ("- 1", "+ 1")
    )
    starts = f"transform(filter({keys}, (key, at) -> {same_hash}), key -> int(key & {2**31 - 1}))"
    window = f"named_struct('words', concat_ws(' ', {words}[at], {words}[at + 1], {words}[at + 2]), 'start', at)"
    return f"sort_array(transform({starts}, at -> {window}))"


def _count_repeated_words(windows: str) -> str:
    neighbours = f"get({windows}, at - 1).words, get({windows}, at + 1).words"
    repeated = f"filter({windows}, (window, at) -> window.words IN ({neighbours}))"
    return f"size(array_distinct(flatten(transform({repeated}, window -> sequence(window.start, window.start + 2)))))"


def _expected_vote_counts(rule: LabelingRule, label: int, n_docs: float) -> list[float]:
    """Return a fairly accurate rule's expected (bad, abstain, good) vote counts on ``n_docs`` documents of a class."""
    p_correct, p_incorrect, epsilon = 0.5, 0.1, 0.001
    p_bad_vote = (
        epsilon if rule.bad == "false" else p_correct if label == BAD else p_incorrect
    )
    p_good_vote = (
        epsilon if rule.good == "false" else p_correct if label == GOOD else p_incorrect
    )
    return [
        n_docs * p_bad_vote,
        n_docs * (1 - p_bad_vote - p_good_vote),
        n_docs * p_good_vote,
    ]


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
