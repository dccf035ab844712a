"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

The model learns three things from labelled documents: which words and stems indicate toxicity, the edit distance each
one can allow before it matches benign words, and how much evidence makes a document toxic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.abuse import AbuseDetector, TermMatches, AbusiveTerm, normalize_words
from macroloom.llm.frames import bounded_sample, with_struct_fields
from macroloom.llm.lexicon import (
    SUFFIX_WILDCARD,
    MAX_SUFFIX_LENGTH,
    MAX_TERM_LENGTH,
    Lexicon,
)
from macroloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from macroloom.llm.shingles import compute_shingle_sets
from macroloom.llm.words import (
    TokenizedTexts,
    to_python_list,
    positions_within_groups,
    slices,
    make_text_udf,
    whole_text,
)
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import aggregate

# Common English insults that seed the lexicon. Training adds terms, and drops seeds that the labels show to be benign.
SEED_TOXIC_WORDS = (
    "asshole bastard bitch cretin disgusting dumbass idiot imbecile loser moron pathetic scum scumbag stupid worthless"
).split()
# Benign English words at edit distance 1 from a seed word.
SEED_BENIGN_WORDS = (
    "batch birch boron botch butch bustard closer ditch hitch idiom itch laser loner looser lose loses lover lower "
    "mormon pitch poser scam scrum slum sum swum witch"
).split()

# Minimum count and share of toxic uses for a learned term, including its fuzzy matches.
MIN_TOXIC_USES = 5
MIN_TOXIC_SHARE = 0.6
# A single use is not enough evidence, so a candidate term must match exactly in this many toxic documents.
MIN_EXACT_MATCH_USES = 2
# Minimum length, number of distinct word forms, and number of distinct toxic documents for a learned stem.
MIN_STEM_LETTERS = 4
MIN_STEM_FORMS = 4
MIN_STEM_DOCUMENTS = 3

# Prior weights for the intercept, the evidence, and the evidence per 100 words.
_PRIOR_WEIGHTS = (-4.0, 5.0, 0.5)
_HIT_SCHEMA = "position bigint, word string, term string, edits bigint, abuse double"
_USAGE_AGGREGATES = {"toxic": "sum(toxic)", "clean": "sum(clean)"}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and the logistic regression ``weights`` that convert a document's hits to a probability."""

    finder: AbuseDetector
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's evidence (the sum of its hit scores) and word count."""
        words = TokenizedTexts.of(texts)
        return _sum_hit_scores(self.finder.find(words), len(texts)), words.counts

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and its lexicon hits."""
        words = TokenizedTexts.of(texts)
        hits = self.finder.find(words)
        scores = sigmoid(
            _features(_sum_hit_scores(hits, len(texts)), words.counts) @ self.weights
        )
        terms = pa.array([term.word for term in self.finder.terms], pa.string()).take(
            hits.term
        )
        fields = {
            "position": hits.position,
            "word": hits.word,
            "term": terms,
            "edits": hits.edits,
            "abuse": hits.abuse,
        }
        offsets = np.searchsorted(hits.text, np.arange(len(texts) + 1))
        return scores, pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    seed_words: Sequence[str] = SEED_TOXIC_WORDS,
) -> ToxicityModel:
    """Train on the texts of up to ``max_docs`` rows of ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Every word and stem that is more common in toxic documents is a candidate term; only the sample size limits their
    number. A stem also matches forms that appear in no labelled document. Label rows with a null are dropped, and
    texts are deduplicated. With no labels, the model uses only ``seed_words``, which may include stems like ``idiot*``.
    """
    sampled_labels = bounded_sample(
        labels.selectExpr("doc_id", "boolean(toxic) AS toxic").dropna(), max_docs
    )
    # The sample size is bounded, so it is safe to broadcast.
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(_drop_near_duplicates(labelled_docs))
        usage = materialize(_count_word_usage(sample))
        detector = _learn_lexicon(
            usage, _learn_stems(usage, sample.where("toxic")), seed_words
        )
        measure_udf = make_text_udf(
            ToxicityModel(detector).measure, "evidence double, n_words bigint"
        )
        measured = with_struct_fields(sample, measure_udf("text"))
        rows = np.array(
            sorted(measured.select("evidence", "n_words", "toxic").collect())
        ).reshape(-1, 3)
    features = SparseMatrix.of(_features(rows[:, 0], rows[:, 1]))
    weights = fit_logistic(features, rows[:, 2], np.array(_PRIOR_WEIGHTS), penalty=0.5)
    return ToxicityModel(detector, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and a ``hits`` array to a DataFrame with a ``text`` column, without a shuffle.

    Each hit has the word's zero-based ``position``, the original ``word``, the lexicon ``term``, their edit distance
    (``edits``), and ``abuse``: the probability, given the surrounding words, that the use is abusive and not a quote.

    A null or empty text gets no hits and the model's lowest score. Texts are never truncated. Duplicate rows get the
    same score. Existing columns with the same names are replaced, and empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        make_text_udf(model.score, f"score double, hits array<struct<{_HIT_SCHEMA}>>")(
            "text"
        ),
    )


def _sum_hit_scores(hits: TermMatches, n_texts: int) -> np.ndarray:
    return np.bincount(hits.text, hits.strength * hits.abuse, n_texts).astype(float)


def _features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = 100 * evidence / np.maximum(n_words, 1)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _drop_near_duplicates(labelled_docs: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash. Near-duplicates of a toxic text would make all its words look toxic."""

    def compute_minhash(texts: pa.Array) -> tuple[list[bytes]]:
        return (
            [
                shingles[:1].tobytes()
                for shingles in compute_shingle_sets(texts, width=3)
            ],
        )

    keyed = with_struct_fields(
        labelled_docs, make_text_udf(compute_minhash, "family binary")("text")
    )
    return (
        keyed.groupBy("family", "toxic")
        .agg(F.min(whole_text("text")).alias("text"))
        .drop("family")
    )


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each normalized ``word``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            words = TokenizedTexts.of(chunk["text"])
            normalized = normalize_words(words)
            n_parts, n_vocab = normalized.counts[words.codes], len(normalized.distinct)
            codes = normalized.codes[
                np.repeat(normalized.bounds[words.codes], n_parts)
                + positions_within_groups(n_parts)
            ]
            text_indices, codes = np.divmod(
                np.unique(np.repeat(words.owners, n_parts) * n_vocab + codes), n_vocab
            )
            toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            counts = {
                name: np.bincount(codes[mask], minlength=n_vocab)
                for name, mask in zip(_USAGE_AGGREGATES, (toxic, ~toxic))
            }
            yield pa.record_batch({"word": normalized.distinct, **counts})

    return aggregate(
        sample.mapInArrow(count_partition, "word string, toxic bigint, clean bigint"),
        ["word"],
        _USAGE_AGGREGATES,
    )


def _learn_stems(usage: DataFrame, toxic_docs: DataFrame) -> list[AbusiveTerm]:
    """Return the stems whose forms indicate toxicity. Many forms in a single document are not enough evidence."""
    candidates = _drop_overlapping_stems(
        _rank_toxic_candidates(_count_stem_usage(usage))
    )
    if not candidates:
        return []
    scored = score_toxicity(
        toxic_docs,
        ToxicityModel(
            AbuseDetector([AbusiveTerm(stem, (1.0,)) for stem in candidates], ())
        ),
    )
    doc_counts = (
        scored.selectExpr("explode(array_distinct(hits.term)) AS stem")
        .groupBy("stem")
        .count()
    )
    return _validate_terms(
        usage,
        sorted(
            stem for stem, count in doc_counts.collect() if count >= MIN_STEM_DOCUMENTS
        ),
    )


def _learn_lexicon(
    usage: DataFrame, stems: Sequence[AbusiveTerm], seed_words: Sequence[str]
) -> AbuseDetector:
    # Exclude stem forms when validating words, as they would make each other's fuzzy matches look toxic.
    stem_forms = _fuzzy_match_terms(usage, {stem.word: 0 for stem in stems}).where(
        ~F.col("word").isin(*seed_words)
    )
    remaining_usage = usage.join(stem_forms, "word", "left_anti")
    terms = [
        *_validate_terms(
            remaining_usage, _rank_toxic_candidates(remaining_usage), seed_words
        ),
        *stems,
    ]

    benign_usage = usage.where("clean > toxic + 1")
    false_positives = _fuzzy_match_terms(
        benign_usage, {term.word: len(term.strengths) - 1 for term in terms}
    )
    allowlist_rows = false_positives.select("word").distinct().collect()
    return AbuseDetector(
        terms, [*SEED_BENIGN_WORDS, *(row.word for row in allowlist_rows)]
    )


def _count_stem_usage(usage: DataFrame) -> DataFrame:
    """Aggregate word usage by stem, keeping stems with at least ``MIN_STEM_FORMS`` forms in toxic documents."""
    exploded = usage.selectExpr(
        "*",
        f"explode(sequence(length(word) - {MAX_SUFFIX_LENGTH}, length(word) - 1)) AS letters",
    )
    stem_expr = f"concat(left(word, letters), '{SUFFIX_WILDCARD}') AS word"
    stems = exploded.where(f"letters >= {MIN_STEM_LETTERS}").selectExpr(
        stem_expr, *_USAGE_AGGREGATES
    )
    return aggregate(
        stems, ["word"], {**_USAGE_AGGREGATES, "forms": "count_if(toxic > 0)"}
    ).where(f"forms >= {MIN_STEM_FORMS}")


def _rank_toxic_candidates(usage: DataFrame) -> list[str]:
    """Return the candidate words or stems in descending order of toxic minus clean uses."""
    candidates = usage.where(
        f"toxic > clean AND toxic >= {MIN_EXACT_MATCH_USES} AND length(word) BETWEEN 3 AND {MAX_TERM_LENGTH}"
    )
    ranked = candidates.orderBy(
        F.expr("toxic - clean").desc(), F.length("word").desc(), F.xxhash64("word")
    )
    return [row.word for row in ranked.select("word").collect()]


def _drop_overlapping_stems(stems: Sequence[str]) -> list[str]:
    """Drop each stem that is a prefix or an extension of an earlier selected stem."""
    selected, seen_prefixes = {}, set()
    for stem in stems:
        prefixes = {stem[:length] + SUFFIX_WILDCARD for length in range(1, len(stem))}
        if stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = None
            seen_prefixes |= prefixes
    return list(selected)


def _validate_terms(
    usage: DataFrame, candidates: Sequence[str], seed_words: Sequence[str] = ()
) -> list[AbusiveTerm]:
    """Return the candidates and seed words whose exact and fuzzy matches meet the toxic usage thresholds."""
    max_edits = {word: _max_edit_distance(word) for word in [*seed_words, *candidates]}
    term_counts = defaultdict(lambda: np.zeros((3, 2)))
    for term, edits, *counts in aggregate(
        _fuzzy_match_terms(usage, max_edits), ["term", "edits"], _USAGE_AGGREGATES
    ).collect():
        term_counts[term][edits] = counts
    scored = (
        (
            word,
            _estimate_match_strengths(
                term_counts[word][: edits + 1], word in seed_words
            ),
        )
        for word, edits in max_edits.items()
    )
    return [AbusiveTerm(word, strengths) for word, strengths in scored if strengths]


def _max_edit_distance(term: str) -> int:
    length = len(term.removesuffix(SUFFIX_WILDCARD))
    return 0 if length < 4 else 1 if length < 7 else 2


def _fuzzy_match_terms(usage: DataFrame, max_edits: dict[str, int]) -> DataFrame:
    """Fuzzy-join ``usage`` to the terms in ``max_edits``, adding the ``term`` and edit distance (``edits``) of each match."""
    lexicon = Lexicon(list(max_edits), list(max_edits.values()))
    terms = pa.array(list(max_edits), pa.string())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, term_idx, edits = lexicon.matches(to_python_list(batch["word"]))
            yield batch.take(word_idx).append_column(
                "term", terms.take(term_idx)
            ).append_column("edits", pa.array(edits))

    return usage.mapInArrow(
        match_partition,
        "word string, toxic bigint, clean bigint, term string, edits bigint",
    )


def _estimate_match_strengths(
    counts_by_distance: np.ndarray, is_seed: bool
) -> tuple[float, ...]:
    """Estimate the confidence of a match at each edit distance from the toxic and clean counts at those distances.

    The allowed distance grows as long as the words at the next distance are not mostly clean. The term is rejected,
    with an empty result, unless its matches within that distance together meet the toxic usage thresholds.
    """
    if is_seed:
        counts_by_distance = counts_by_distance + np.eye(len(counts_by_distance), 2) * [
            MIN_TOXIC_USES,
            0,
        ]
    toxic, clean = counts_by_distance.T
    cutoff = 1
    while (
        cutoff < len(counts_by_distance)
        and toxic[cutoff] >= clean[cutoff]
        and (cutoff == 1 or toxic[cutoff] > 0)
    ):
        cutoff += 1
    cutoff = max(cutoff, min(2, len(counts_by_distance))) if is_seed else cutoff
    count_cutoff = 1 if is_seed else cutoff
    toxic_share = toxic[:count_cutoff].sum() / (
        counts_by_distance[:count_cutoff].sum() + 1
    )
    if toxic[:count_cutoff].sum() < MIN_TOXIC_USES or toxic_share < MIN_TOXIC_SHARE:
        return ()
    return tuple(float(toxic_share * 0.8**edits) for edits in range(cutoff))
