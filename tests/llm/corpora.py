"""Small synthetic corpora for the tests."""

import random
import re
import string

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, for testing name collisions with input columns.
CLASHING_COLUMNS = (
    "place row flag verdict node root label tile doc words lines votes score kept n_tokens epoch block position weight "
    "piece length ids offset sequence_id host path rule hits notices n_words lang_pred source_key _1 _2"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ing".split(),
    "de": "sch ung keit ein ber ach ü ß".split(),
}
_FUNCTION_WORDS = {"en": ["the", "of", "and"], "de": ["der", "und"]}


def generate_prose(seed, n_words, lang="en"):
    """Generate sentences of random pseudo-words mixed with function words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    mixed_words = (
        rng.choice(_FUNCTION_WORDS[lang]) if rng.random() < 0.25 else word
        for word in words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in mixed_words)


def replace_random_words(text, n_edits, seed):
    """Return the text with up to n_edits randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = generate_prose("long", 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c ", "de", None),
    (4, "One", "en", "books"),
    (5, "ONE", "en", None),
    (6, "two words", "en", "web"),
    (7, "École ÜBER straße", "de", "web"),
    (8, "école über STRAßE", "de", "books"),
    (9, "no\xa0break line \x00 nul 😀 日本語", None, "books"),
    (10, "1234 ... $$$", "en", "web"),
    (11, LONG_TEXT, "en", "books"),
    (12, LONG_TEXT + " and a different end", "en", "web"),
    (13, generate_prose(13, 120), "en", "web"),
    (13, generate_prose(13, 120), "en", "web"),
    (14, generate_prose(14, 90, "de"), "de", "web"),
    (14, generate_prose(41, 70), "en", "books"),
    (None, generate_prose(13, 120), "en", "web"),
    (None, generate_prose(15, 80), None, None),
    (-(2**62), "a a a a a a", "en", "web"),
    (None, None, None, None),
]


def documents(spark, rows=EDGE_CASE_DOCUMENTS, partitions=3):
    """Create a documents DataFrame. Rows may omit trailing columns."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
