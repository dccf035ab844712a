import re
from collections import Counter

import numpy as np
import pytest

from macroloom.llm.queries import URL_RULES, url_verdicts
from macroloom.llm.urls import (
    BASE_LOG_ODDS,
    UrlRule,
    classify_urls,
    load_seed_urls,
    train_url_model,
)
from tests.llm.corpora import sort_rows, with_clashing_columns
from tests.support import make_df, table_rows, collect_tuples

# Synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "https://com",
        "https://com/",
        "https://telecom/",
        "ftp://NET/es/x",
    ),
    *(
        "https://WWW.Example.com/en/a?b#c",
        "https://m.www.example.com/en/",
        "https://wwww.example.com/en/",
    ),
    *(
        "https://example.com/EN/",
        "https://example.com/en",
        "https://example.com?x=/en/",
        "https://example.com:80/en/",
    ),
    *(
        "https://É.example.net/fr/é\n",
        "x?to=https://a.net/es/://b.com/",
        "https://a.org/" + "long/" * 50_000,
    ),
    *("https://example.com/en/", "https://example.com/en/"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(load_seed_urls(spark))


def brute_force(url):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def collect_rule_verdicts(classified_df):
    return collect_tuples(
        classified_df, "host", "path", "rule", "if(rule IS NOT NULL, verdict, NULL)"
    )


def test_rule_verdicts_match_brute_force(spark, corpus_dir):
    expected = [brute_force(page["url"]) for page in table_rows(corpus_dir, "pages")]
    assert collect_rule_verdicts(url_verdicts(spark, corpus_dir)) == sort_rows(expected)


def test_edge_case_urls(spark, model):
    classified_df = classify_urls(
        with_clashing_columns(make_df(spark, "url string", zip(EDGE_CASE_URLS))),
        model,
        URL_RULES,
    )
    assert collect_rule_verdicts(classified_df) == sort_rows(
        map(brute_force, EDGE_CASE_URLS)
    )
    assert (
        classified_df.where(
            "rule IS NULL AND NOT verdict <=> if(p_block > 0.5, 'block', 'allow')"
        ).count()
        == 0
    )
    assert collect_tuples(classified_df.where("url IS NULL"), "verdict") == [("allow",)]


def test_model_generalizes_to_unseen_hosts(spark, model):
    bad_hosts = [
        "grand-casino",
        "mega-bets",
        "herbal-pills",
        "ads-pixel",
        "spam-seo",
        "xxx-porn",
        "jackpot-slots",
    ]
    good_hosts = [
        "morning-news",
        "chemistry",
        "town-library",
        "pottery",
        "violin-lessons",
        "harbour",
        "geology",
    ]
    urls_df = make_df(
        spark,
        "url string, bad boolean",
        [
            (f"https://{h}.example.org/en/17", h in bad_hosts)
            for h in bad_hosts + good_hosts
        ],
    )
    assert (
        classify_urls(urls_df, model).where("bad != (verdict = 'block')").count() == 0
    )


def test_rules_override_model_and_ties_resolve_to_first_rule(spark, model):
    urls_df = make_df(spark, "url string", [("https://casino.example.org/",)])
    rules = [UrlRule("allow", "example.org"), UrlRule("block", "example.org")]
    assert collect_tuples(
        classify_urls(urls_df, model, rules), "verdict", "p_block > 0.5"
    ) == [("allow", True)]


def test_empty_inputs(spark):
    untrained_model = train_url_model(
        make_df(
            spark,
            "url string, blocked boolean",
            [(None, True), ("https://a.org/", None)],
        )
    )
    urls_df = make_df(spark, "url string", [("https://a.org/",)])
    log_odds, verdict = collect_tuples(
        classify_urls(urls_df, untrained_model),
        "ln(p_block / (1 - p_block))",
        "verdict",
    )[0]
    assert (log_odds, verdict) == (pytest.approx(BASE_LOG_ODDS), "allow")
    assert classify_urls(urls_df.limit(0), untrained_model).collect() == []


def plain_ngrams(url):
    """Count the character n-grams in a short URL's host and path, without feature hashing."""
    fields = (
        f".{'.'.join(re.findall('[a-z]+', part))}."
        for part in re.match(r"\w+://([^/]*)(.*)", url).groups()
    )
    ngram_specs = (
        (field, text, size) for field, text in enumerate(fields) for size in (3, 4, 5)
    )
    return Counter(
        (field, text[i : i + size])
        for field, text, size in ngram_specs
        for i in range(len(text) - size + 1)
    )


def test_model_matches_newtons_method_on_unhashed_ngrams(spark):
    # Synthetic test data.
    labels = {
        "http://bet-now.test/win": True,
        "http://best-bets.test/": True,
        "http://news.test/winter/7": False,
    }
    urls = sorted([*labels, "http://better-news.test/win"])
    vocabulary = list(sum(map(plain_ngrams, urls), Counter()))
    x_eval, x_train = (
        np.array(
            [[plain_ngrams(url)[ngram] for ngram in vocabulary] for url in dataset]
        )
        for dataset in (urls, labels)
    )
    weights = np.zeros(len(vocabulary))
    for _ in range(200):
        p = 1 / (1 + np.exp(-BASE_LOG_ODDS - x_train @ weights))
        gradient = x_train.T @ (p - list(labels.values())) + 0.2 * weights
        weights -= 0.2 * np.linalg.solve(
            x_train.T * p * (1 - p) @ x_train + 0.2 * np.eye(len(vocabulary)), gradient
        )
    trained_model = train_url_model(
        make_df(spark, "url string, blocked boolean", labels.items())
    )
    actual = collect_tuples(
        classify_urls(make_df(spark, "url string", zip(urls)), trained_model),
        "url",
        "p_block",
    )
    assert [p for _, p in actual] == pytest.approx(
        1 / (1 + np.exp(-BASE_LOG_ODDS - x_eval @ weights)), abs=1e-3
    )
