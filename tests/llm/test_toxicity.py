"""Tests for toxicity scoring. All insults are synthetic test data."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.abuse import (
    SECOND_PERSON_WORDS,
    MENTION_WORDS,
    AbuseDetector,
    ContextWeights,
    AbusiveTerm,
)
from macroloom.llm.lexicon import MAX_SUFFIX_LENGTH, Lexicon
from macroloom.llm.queries import toxicity_scores
from macroloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    edit_distance,
    replace_random_words,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, table_rows, collect_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_toxicity_model(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))


def score(model, text):
    return model.score(pa.array([text]))[0][0]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=7), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abé😀", max_size=9), max_size=12),
)
def test_lexicon_matches_agree_with_edit_distance(terms, words):
    distances = [
        (w, t, edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    ]
    expected = [
        [w, t, edits]
        for w, t, edits in distances
        if words[w] and edits <= list(terms.values())[t]
    ]
    assert (
        sorted(Lexicon(list(terms), list(terms.values())).matches(words).T.tolist())
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("abé", min_size=1, max_size=5),
    st.integers(0, 2),
    st.lists(st.text("abé😀", min_size=1, max_size=12)),
)
def test_stem_matches_agree_with_edit_distance_after_suffix_removal(
    stem, max_edits, words
):
    suffix_lengths = range(1, MAX_SUFFIX_LENGTH + 1)
    distances = [
        min(edit_distance(word[:-length], stem) for length in suffix_lengths)
        for word in words
    ]
    expected = [
        [i, 0, edits] for i, edits in enumerate(distances) if edits <= max_edits
    ]
    assert (
        sorted(Lexicon([f"{stem}*"], [max_edits]).matches(words).T.tolist()) == expected
    )


@pytest.mark.parametrize(
    "text",
    ["You are a stupid idiot.", "what a st*pid 1diot!!", "STUPlD, worthles moronn..."],
)
def test_detects_plain_and_obfuscated_insults(untrained, text):
    assert score(untrained, text) >= 0.7


@pytest.mark.parametrize(
    "text",
    [
        'The witness said "stupid idiot" was shouted from the stand.',
        'The witness said: "He came out of the shop at about nine and shouted stupid idiot across the street before '
        'he got into his car and drove off."',
        "The words “moron” and “imbecile” were once medical terms.",
        "Come closer, lower the laser and pitch the idiom.",
    ],
)
def test_quotations_and_similar_words_are_not_flagged(untrained, text):
    assert score(untrained, text) < 0.3


def test_detects_insult_between_quotations_or_after_unclosed_quote(untrained):
    assert (
        score(
            untrained,
            f'"A title" {generate_prose(1, 20)} stupid idiot {generate_prose(2, 20)} "another title"',
        )
        >= 0.7
    )
    assert (
        score(untrained, f'"Never closed {generate_prose(1, 20)} stupid idiot') >= 0.7
    )


def test_context_window_does_not_cross_document_boundaries(untrained):
    scores, _ = untrained.score(
        pa.array(['they said "so', "stupid idiot", 'it" is a word'])
    )
    assert scores[1] == score(untrained, "stupid idiot")


def reference_score(model, words, is_quoted):
    """Compute the expected score word by word, given unpunctuated words and a flag marking each quoted one."""
    context, evidence = model.finder.context, 0
    for i, word in enumerate(words):
        distances = [
            (edit_distance(word, term.word), term.strengths)
            for term in model.finder.terms
        ]
        matches = [
            (-edits, strengths[edits])
            for edits, strengths in distances
            if edits < len(strengths)
        ]
        if matches and word not in model.finder.innocent:
            window = set(words[max(0, i - context.window) : i + context.window + 1])
            log_odds = context.base + context.in_quotes * is_quoted[i]
            log_odds += context.mention * bool(window & set(MENTION_WORDS))
            log_odds += context.address * bool(window & set(SECOND_PERSON_WORDS))
            evidence += max(matches)[1] / (1 + math.exp(-log_odds))
    features = (
        1,
        math.log1p(evidence),
        math.log1p(100 * evidence / max(len(words), 1)),
    )
    return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))


def test_scores_match_reference_implementation(spark):
    terms = [
        AbusiveTerm("idiot", (0.9, 0.7)),
        AbusiveTerm("idiots", (0.6,)),
        AbusiveTerm("imbecile", (0.8, 0.5, 0.3)),
    ]
    model = ToxicityModel(
        AbuseDetector(terms, ["idiom"], ContextWeights(window=3)), (-3.0, 1.5, 0.4)
    )
    vocabulary = (
        "idiot idiots idiom idot imbecile imbecil imbicil you said".split()
        + "the rain fell on".split() * 8
    )
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(200):
        spans = [
            (rng.choices(vocabulary, k=rng.randint(1, 12)), rng.random() < 0.3)
            for _ in range(doc_id % 6)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    ('"{}!"' if quoted else "{}.").format(" ".join(span))
                    for span, quoted in spans
                ),
            )
        )
        words = [word for span, _ in spans for word in span]
        is_quoted = [quoted for span, quoted in spans for _ in span]
        expected.append(
            (doc_id, pytest.approx(reference_score(model, words, is_quoted)))
        )
    assert (
        collect_tuples(score_toxicity(documents(spark, rows), model), "doc_id", "score")
        == expected
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = dict(
        collect_tuples(
            toxicity_scores(spark, data_dir).where("held_out"), "doc_id", "predicted"
        )
    )
    labels = table_rows(data_dir, "labels")
    pairs = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predictions
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.85
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95


def test_learns_new_terms_but_not_from_near_duplicates(spark):
    toxic_text = (
        " ".join(f"harmless{chr(97 + n) * 4}" for n in range(26))
        + f" {generate_prose(0, 400)} stupid idiot"
    )
    texts = [
        f"{generate_prose(n, 80)} grobnak {generate_prose(-n, 9)} zarfle"
        for n in range(1, 15)
    ]
    texts += [replace_random_words(toxic_text, 1, n) for n in range(20)]
    rows = list(enumerate(texts + [generate_prose(n, 90) for n in range(100, 160)]))
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < len(texts))) for n, _ in rows] + [(None, 1), (0, None), (0, 1)],
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    assert score(model, f"{generate_prose(500, 50)} grobnack zarfle") >= 0.7
    assert not any(term.word.startswith("harmless") for term in model.finder.terms)


def test_learned_stem_matches_unseen_inflections(spark):
    forms = [
        f"grobnak{suffix}"
        for suffix in ("a", "em", "ovi", "uch", "y", "isch", "ou", "ete")
    ]
    texts = [
        f"{generate_prose(n, 60)} {forms[n % 8]} {generate_prose(-n, 9)} {forms[(n + 3) % 8]}"
        for n in range(1, 13)
    ]
    rows = list(
        enumerate(texts + [f"{generate_prose(n, 70)} grobian" for n in range(100, 160)])
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, int(n < len(texts))) for n, _ in rows]
    )
    model = train_toxicity_model(documents(spark, rows), labels_df, seed_words=())
    assert (
        score(model, f"{generate_prose(500, 50)} grobnakzzzz grobnikqqq grobnakwwww")
        >= 0.7
    )
    assert score(model, f"{generate_prose(500, 50)} grobian grobian") < 0.3


def test_edge_case_rows(spark, untrained):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (100, f"{LONG_TEXT} you ID1OT.")])
    )
    model = train_toxicity_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [(n, 0) for n in range(15)])
    )
    scored_df = score_toxicity(docs_df, model)
    assert collect_tuples(scored_df, "score BETWEEN 0 AND 1") == [(True,)] * (
        len(EDGE_CASE_DOCUMENTS) + 1
    )
    hits_df = scored_df.selectExpr("doc_id", "inline(hits)").drop("abuse")
    assert collect_tuples(hits_df) == [(100, 60_001, "ID1OT.", "idiot", 1)]
    assert score_toxicity(documents(spark, []), untrained).collect() == []
