"""Language identification using unigram models marginalized over segmentations.

All languages share a fixed, public vocabulary of byte-level tokens, and each has its own token probabilities. A text's
likelihood under a language is the sum over all of its segmentations, computed with the forward algorithm. The
probabilities are trained with expectation-maximization (EM), with the E-step distributed across the cluster.

Two background models detect unknown languages, which would otherwise be assigned to the closest known language with
high confidence. The uniform model gives every token the same probability and detects unknown scripts. The character
model uses only the best language's letter frequencies and detects text with that language's alphabet but not its words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.llm.frames import sample_per_label, with_struct_fields
from macroloom.llm.segmentation import Lattice, Vocabulary
from macroloom.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    group_indices,
    slices,
    make_text_udf,
    whole_text,
)
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import aggregate

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Fraction of each language's probability mass spread uniformly over the vocabulary, to cover unseen tokens.
SMOOTHING = 0.01
# Ratio of a token's background probability to its probability in a language that never saw it. The background thus only
# wins when most of a text is unknown to every language. Its low prior odds avoid rejecting one- or two-word texts.
BACKGROUND_ADVANTAGE = 10
BACKGROUND_ODDS = 0.001
# Fraction of the character model's probability mass spread uniformly over all bytes, to cover foreign accents.
LETTER_SMOOTHING = 0.1
# Tokens fit a language's own texts better than single letters do. Related languages share some tokens, so the character
# model receives this fraction of the log-likelihood gain. Keeping it below 0.5 allows for bilingual texts.
LETTER_CREDIT = 0.4
# Maximum size (bytes x languages) of the probability table for one lattice.
LATTICE_CELLS = 1 << 21

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Token ``probabilities``, with one column for each of the ``languages``, and per-language log priors."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its posterior, discounted if a background model fits better."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words, runs, run_strings = _extract_letter_runs(texts)
        scores = self._forward(words, runs, run_strings, self._with_background)
        log_odds = scores[:, :-1] + self.log_priors
        best_scores = log_odds.max(axis=1)
        char_scores = self._letter_by_letter(
            words, runs, run_strings, log_odds.argmax(axis=1)
        )
        background_margins = np.maximum(
            scores[:, -1] - best_scores,
            _discount_repeated_words(char_scores - best_scores, words),
        )
        discount_factors = np.exp(
            -np.maximum(background_margins + np.log(BACKGROUND_ODDS), 0)
        )
        posteriors = discount_factors / np.exp(log_odds - best_scores[:, None]).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return (
            labels[np.where(has_letter, log_odds.argmax(axis=1), -1)].tolist(),
            posteriors * has_letter,
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        return self._forward(*_extract_letter_runs(texts), self.probabilities)

    @property
    def _with_background(self) -> np.ndarray:
        vocab_size = self.vocabulary.n_pieces
        return np.column_stack(
            [
                self.probabilities,
                np.full(vocab_size, BACKGROUND_ADVANTAGE * SMOOTHING / vocab_size),
            ]
        )

    @cached_property
    def _letter_weights(self) -> np.ndarray:
        byte_counts = self.vocabulary.byte_uses(self.probabilities)
        bytes_per_token = byte_counts.sum(axis=0)
        weights = np.log(
            (1 - LETTER_SMOOTHING) * byte_counts / bytes_per_token
            + LETTER_SMOOTHING / 256
        )
        gain = (self.probabilities * np.log(self.probabilities)).sum(axis=0) - (
            byte_counts * weights
        ).sum(axis=0)
        return weights + LETTER_CREDIT * gain / bytes_per_token

    def _letter_by_letter(
        self,
        words: TokenizedTexts,
        runs: TokenizedTexts,
        run_strings: pa.Array,
        language_ids: np.ndarray,
    ) -> np.ndarray:
        """Return each text's log-likelihood under its language's byte unigram model, adjusted by ``LETTER_CREDIT``."""
        (byte_values, lengths), scores = to_utf8_bytes(run_strings), np.zeros(
            len(language_ids)
        )
        for language_id in np.unique(language_ids):
            run_scores = np.bincount(
                group_indices(lengths),
                self._letter_weights[byte_values, language_id],
                len(lengths),
            )
            scores = np.where(
                language_ids == language_id,
                words.totals(runs.totals(run_scores)),
                scores,
            )
        return scores

    def _forward(
        self,
        words: TokenizedTexts,
        runs: TokenizedTexts,
        run_strings: pa.Array,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        chunks = (
            run_strings[row_slice]
            for row_slice in _lattice_slices(run_strings, probabilities)
        )
        run_scores = np.vstack(
            [
                Lattice(self.vocabulary, chunk).log_likelihoods(probabilities)
                for chunk in chunks
            ]
        )
        return words.totals(runs.totals(run_scores))


def train_language_model(
    labeled_docs: DataFrame,
    vocabulary_file: str | Path,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``docs_per_language`` documents per language, sampled by hash.

    Rows with a null ``lang`` or no letters are excluded. Priors are estimated from all remaining rows.
    ``vocabulary_file`` is a ``.tiktoken`` file; it is read on the driver and serialized with the model.
    """
    valid_docs = labeled_docs.select(
        "doc_id", F.col("lang").cast("string"), "text"
    ).dropna(subset="lang")
    valid_docs = valid_docs.where(F.col("text").rlike(_LETTER_PATTERN))
    doc_counts = dict(
        sorted(valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    vocabulary = Vocabulary.read(vocabulary_file)
    probabilities = np.full(
        (vocabulary.n_pieces, len(doc_counts)), 1 / vocabulary.n_pieces
    )
    if doc_counts:
        with scratch_tables(labeled_docs.sparkSession) as scratch:
            word_counts = scratch(
                _count_words_by_language(
                    sample_per_label(valid_docs, "lang", doc_counts, docs_per_language),
                    list(doc_counts),
                )
            )
            for _ in range(iterations):
                probabilities = _run_em_step(word_counts, vocabulary, probabilities)
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(vocabulary, tuple(doc_counts), np.log(priors), probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to a DataFrame with ``text``, without a shuffle.

    Only letters are scored, after lowercasing. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Text in an unknown script or language gets the closest language and a
    score near 0. Texts are never truncated. Ties go to the language that sorts first. Duplicate rows get the same
    result. Existing columns with the same names are overwritten, and empty input produces empty output.
    """
    return with_struct_fields(docs, _build_prediction_column(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows that :func:`identify_language` assigns to ``allowed_languages`` with at least ``min_score``.

    Rows are returned unchanged. By default, all of the model's languages except ``und`` are allowed. A model with no
    languages has no basis for rejecting any, so by default it keeps every text that contains a letter.
    """
    if allowed_languages is None and not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    allowed_languages = (
        set(model.languages) - {UNDETERMINED}
        if allowed_languages is None
        else allowed_languages
    )
    prediction = _build_prediction_column(model)
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _build_prediction_column(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")("text")


def _extract_letter_runs(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts, pa.Array]:
    """Return the words, the lowercased letter runs of each distinct word, and the distinct runs with a leading space."""
    words = TokenizedTexts.of(texts)
    runs = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " ")
    )
    return words, runs, pc.utf8_replace_slice(runs.distinct, 0, 0, " ")


def _discount_repeated_words(margins: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Scale positive background margins by each text's distinct-word ratio, since repeats add no new evidence."""
    margins = margins.copy()
    for text_idx in np.flatnonzero((margins > 0) & (words.counts > 0)):
        word_ids = words.codes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        margins[text_idx] *= len(np.unique(word_ids)) / len(word_ids)
    return margins


def _lattice_slices(
    run_strings: pa.Array, probabilities: np.ndarray
) -> Iterator[slice]:
    return slices(
        run_strings, most_bytes=LATTICE_CELLS // probabilities.shape[1], row_bytes=1
    )


def _count_words_by_language(sample: DataFrame, languages: list[str]) -> DataFrame:
    """Count occurrences of each ``spelling`` per ``language``, which is an index into ``languages``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            for language in chunk["lang"].unique().to_pylist():
                words, runs, run_strings = _extract_letter_runs(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                word_counts = np.bincount(words.codes, minlength=len(words.distinct))
                run_counts = np.bincount(
                    runs.codes, word_counts[runs.owners], len(run_strings)
                ).astype(np.int64)
                language_ids = np.full(len(run_strings), languages.index(language))
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "spelling": run_strings,
                        "times": run_counts,
                    }
                ).filter(run_counts > 0)

    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    texts = sample.select("lang", whole_text("text").alias("text")).repartition(
        num_partitions
    )
    partial_counts = texts.mapInArrow(
        count_partition, "language bigint, spelling string, times bigint"
    )
    return aggregate(partial_counts, ["language", "spelling"], {"times": "sum(times)"})


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. Collects at most one row per token and language to the driver."""
    e_step = partial(
        _compute_expected_counts, vocabulary=vocabulary, probabilities=probabilities
    )
    partial_counts = word_counts.mapInArrow(e_step, "cell bigint, uses double")
    sparse_counts = aggregate(partial_counts, ["cell"], {"uses": "sum(uses)"}).toArrow()
    counts = np.zeros_like(probabilities)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    return (1 - SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + SMOOTHING / vocabulary.n_pieces


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(probabilities)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in _lattice_slices(batch["spelling"], probabilities)
    ):
        word_counts = np.zeros((len(chunk), probabilities.shape[1]))
        word_counts[np.arange(len(chunk)), chunk["language"].to_numpy()] = chunk[
            "times"
        ].to_numpy()
        counts += Lattice(vocabulary, chunk["spelling"]).expected_counts(
            probabilities, word_counts
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
    )
