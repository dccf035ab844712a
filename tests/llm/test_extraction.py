"""All HTML pages in this module are synthetic test data."""

import html
import re
from collections import Counter
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macroloom.llm import extraction
from macroloom.llm.decision_tree import DecisionTree
from macroloom.llm.extraction import (
    extract_main_text,
    extract_page_blocks,
    load_seed_blocks,
    train_block_classifier,
)
from macroloom.llm.html_blocks import ARTICLE, parse_text_blocks
from macroloom.llm.queries import main_texts
from tests.llm.corpora import LONG_TEXT, generate_prose, with_clashing_columns
from tests.support import make_df, table_rows, collect_tuples

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 35)
OTHER = generate_prose(3, 45)
LINKS = "<a href=/a>Home</a> | <a href=/b>World news</a> | <a href=/c>Contact</a>"

PAGES = {
    "semantic markup": f"""<head><title>Tab</title><style>p {{}}</style><script>x = "</p><p>no"</script></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><div class="cookie-banner">{OTHER}</div>
        <main><article><header><h1>The title</h1></header><p>{FIRST}<div class=ad>{OTHER}</div><p>Yes.<p>{SECOND}</p>
        <form><p>{OTHER}</p></form><section id=comments><article><p>{OTHER}</p></article></section></article></main>
        <aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id=topMenu>{LINKS}</div><div class="post-content tag-cookies">
        <h2>The title</h2><p class=advert>{OTHER}<p>{FIRST}</p><p hidden>{OTHER}</p><ul><li>Yes.</ul>{SECOND}</div>
        <div class=sidebar>{OTHER}</div><div class=box>{OTHER}</div>""",
    "no hints": f"""<div>{LINKS}</div><h1>The title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div>
        <div>{LINKS}</div><div>Small print, 2024</div>""",
    "a wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><article><h1>The title</h1><p>{FIRST}
        <p>Yes.<p>{SECOND}</article><div class=sidebar>{OTHER}</div></div>""",
    "only such a wrapper": f"<div id=sidebarWrap><p>{LINKS}<h1>The title</h1><p>{FIRST}<p>Yes.<p>{SECOND}<p>{LINKS}",
    "a state as a name": f'<article class="post comments-open"><h1>The title</h1><p>{FIRST}<p>Yes.<p>{SECOND}',
    "subjects as names": f"""<article><h2 id="binary-search">The title</h2><p>{FIRST}<p>Yes.
        <section id="related-work"><p>{SECOND}</section><div class="share-this">{LINKS}</div></article>""",
    "a form around all": f"<form>{LINKS}<article><h1>The title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</article>Send</form>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(load_seed_blocks(spark))


def article_of(page):
    article_html = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(segment).split())
                for segment in re.split("<[^>]*>", article_html)
            ),
        )
    )


def test_extracts_article_text_from_corpus_pages(spark, corpus_dir):
    articles = [
        (page["page_id"], page["url"], article_of(page["html"]))
        for page in table_rows(corpus_dir, "pages")
    ]
    assert collect_tuples(main_texts(spark, corpus_dir)) == [
        (*article, len(article[2])) for article in articles
    ]


def without_semantic_markup(page):
    return re.sub(
        r"<(/?)(?:article|main|nav|aside|header|footer|section|div)\b[^>]*>",
        r"<\1div>",
        page or "",
    )


def block_precision_and_recall(classifier, pages):
    texts = classifier.extract(pa.array(map(without_semantic_markup, pages)))[0]
    predicted, expected = (
        Counter(
            (n, line) for n, text in enumerate(page_texts) for line in text.splitlines()
        )
        for page_texts in (texts, map(article_of, pages))
    )
    return (predicted & expected).total() / predicted.total(), (
        predicted & expected
    ).total() / expected.total()


def test_relies_on_neighbor_features_without_semantic_markup(classifier, labelled_dir):
    pages = [page["html"] for page in table_rows(labelled_dir, "pages")]
    assert min(block_precision_and_recall(classifier, pages)) > 0.97
    compute_features = extraction._features
    feature_mask = [
        not name.startswith(("previous", "next")) for name in extraction.FEATURES
    ]
    with patch.object(
        extraction, "_features", lambda blocks: compute_features(blocks) * feature_mask
    ):
        assert min(block_precision_and_recall(classifier, pages)) < 0.9


def test_keeps_plain_article_paragraphs_regardless_of_neighbors(classifier):
    sizes, densities = [0, 1, 5, 20, 200], [0, 0.3, 1]
    blocks = product(
        [ARTICLE], [0], sizes[1:], [False], densities, sizes, densities, sizes
    )
    assert classifier.tree.predict(np.array(list(blocks))).all()


def test_untrained_classifier_keeps_every_block(spark):
    untrained = train_block_classifier(load_seed_blocks(spark).limit(0))
    assert untrained.extract(pa.array(["<nav>menu</nav><p>text"]))[0] == ["menu\ntext"]


@pytest.mark.parametrize("layout", PAGES)
def test_removes_boilerplate_and_keeps_short_paragraphs(classifier, layout):
    assert classifier.extract(pa.array([PAGES[layout]]))[0] == [
        f"The title\n{FIRST}\nYes.\n{SECOND}"
    ]


def test_handles_edge_case_pages(spark, classifier):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav><!-- <p>note</p> -->", ""),
        (
            "<article>a &amp;lt; b&nbsp;&#x1F600;\n\t<b>bo</b>ld<br>1 < 2",
            "a &lt; b 😀 bold 1 < 2",
        ),
        ("</div></p><article><p>same<p>same<script>never closed", "same\nsame"),
        ("<article>" + "<div>" * 20_000 + "deep", "deep"),
        *[(f"<article><p>{LONG_TEXT}", LONG_TEXT)] * 2,
    ]
    pages = with_clashing_columns(
        make_df(spark, "html string, expected string, text string", cases)
    )
    assert collect_tuples(extract_main_text(pages, classifier), "text = expected") == [
        (True,)
    ] * len(cases)
    assert extract_main_text(pages.limit(0), classifier).collect() == []


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&;!-[]='\" ap",
                "<![",
                "<!--",
                "<script>",
                "<li>",
                "</p>",
                "&#",
                " class",
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_blocks(fragments):
    for block in parse_text_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""
        assert 0 <= block.link_density <= 1


def test_classifier_trained_on_custom_pages_uses_neighbor_features(spark):
    # The two short blocks can only be distinguished by the length of the previous block.
    rows = [
        (n, f"<p>{generate_prose(n, 30 + n)}<p>in<p>{LINKS}<p>out<p>{LINKS}")
        for n in range(30)
    ]
    pages = make_df(spark, "page_id bigint, html string", rows)
    train_df = extract_page_blocks(pages.where("page_id < 20")).selectExpr(
        "*", "position < 2 AS is_main"
    )
    held_out_df = extract_main_text(
        pages.where("page_id >= 20"), train_block_classifier(train_df)
    )
    assert collect_tuples(held_out_df, "page_id", "text") == [
        (n, f"{generate_prose(n, 30 + n)}\nin") for n in range(20, 30)
    ]


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        DecisionTree.fit(features[:1000], labels[:1000], 4, 2).predict(features[1000:])
        == labels[1000:]
    ).mean() > 0.98
