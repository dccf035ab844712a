"""URL filtering with explicit rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.functions.sql import case_when, literal
from macroloom.llm.frames import bounded_sample, read_bundled_csv, with_struct_fields
from macroloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from macroloom.llm.words import (
    to_code_points,
    to_python_list,
    group_indices,
    splitmix64_hash,
    make_text_udf,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 18
# N-grams of a host or path longer than this are down-weighted, so that length alone doesn't drive the score.
FULL_WEIGHT_LETTERS = 40
# The log odds of a URL with no informative n-grams. Negative, so that URLs are allowed by default.
BASE_LOG_ODDS = -2.0

_HOST_PATH_PATTERN = literal(r"://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    @property
    def condition(self) -> str:
        """A SQL predicate on ``host`` and ``path`` that is true when the rule matches."""
        return f"endswith(concat('.', host), {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: np.ndarray

    def score(self, hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each URL should be blocked."""
        return (
            sigmoid(BASE_LOG_ODDS + _hash_ngrams(hosts, paths).times(self.weights)),
        )


def train_url_model(
    labelled_urls: DataFrame, max_rows: int = 20_000, penalty: float = 0.2
) -> UrlModel:
    """Train on up to ``max_rows`` rows of ``url`` and the boolean label ``blocked``. Rows with a null are dropped."""
    non_null_urls = labelled_urls.selectExpr(
        "url", "boolean(blocked) AS blocked"
    ).dropna()
    sample = with_host_and_path(bounded_sample(non_null_urls, max_rows)).toArrow()
    features = _hash_ngrams(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    blocked = sample["blocked"].to_numpy()
    return UrlModel(
        fit_logistic(features, blocked, np.zeros(HASH_BUCKETS), penalty, BASE_LOG_ODDS)
    )


def load_seed_urls(spark: SparkSession) -> DataFrame:
    """Load a small labelled seed dataset that blocks gambling, pharma, adult, ad, spam, fraud and piracy sites."""
    return read_bundled_csv(spark, "labelled_urls.csv", "blocked boolean, url string")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``p_block``, ``rule`` and ``verdict`` to a DataFrame with a ``url``, without a shuffle.

    The matching rule with the longest name takes precedence, with ties going to the first. If no rule matches,
    ``rule`` is null, and the URL is blocked if the model's ``p_block`` exceeds ``threshold``.

    A null URL, or one without ``://``, has an empty host and path, so it is scored at ``BASE_LOG_ODDS``. URLs are
    never truncated. Duplicate rows get the same verdict. Existing columns with the same names are replaced, and empty
    input produces empty output.
    """
    scored = with_struct_fields(
        with_host_and_path(pages),
        make_text_udf(model.score, "p_block double")("host", "path"),
    )
    rules_by_condition: dict[str, UrlRule] = {}
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        rules_by_condition.setdefault(rule.condition, rule)
    model_verdict = (
        f"if(p_block > {literal(threshold)}, {literal(BLOCK)}, {literal(ALLOW)})"
    )
    rule_name = case_when(
        {cond: literal(rule.name) for cond, rule in rules_by_condition.items()},
        "string(NULL)",
    )
    verdict = case_when(
        {cond: literal(rule.verdict) for cond, rule in rules_by_condition.items()},
        model_verdict,
    )
    return scored.withColumns({"rule": F.expr(rule_name), "verdict": F.expr(verdict)})


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased) and ``path`` columns."""
    host, path = (
        F.expr(f"coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, {group}), '')")
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _hash_ngrams(*fields: pa.Array) -> SparseMatrix:
    """Build a hashed n-gram feature matrix with one row per URL. Hashes are salted per field."""
    entries = []
    for salt, field in enumerate(fields, start=1):
        # Digits and punctuation carry little signal, so treat them only as word separators.
        normalized = to_python_list(
            pc.utf8_trim(
                pc.replace_substring_regex(pc.utf8_lower(field), r"\PL+", "."), "."
            )
        )
        code_points, lengths = to_code_points([f".{text}." for text in normalized])
        row_indices = group_indices(lengths)
        hashes = splitmix64_hash(code_points.astype(np.uint64) + (salt << 32))
        for size in range(2, max(NGRAM_SIZES) + 1):
            hashes = splitmix64_hash(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                valid_starts = np.flatnonzero(
                    row_indices[: len(hashes)] == row_indices[size - 1 :]
                )
                rows = row_indices[valid_starts]
                columns = (hashes[valid_starts] % HASH_BUCKETS).view(np.int64)
                entries.append(
                    (rows, columns, np.minimum(1, FULL_WEIGHT_LETTERS / lengths[rows]))
                )
    return SparseMatrix(len(fields[0]), *map(np.concatenate, zip(*entries)))
