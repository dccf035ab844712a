"""Main-text extraction using shallow text features (Kohlschütter, Fankhauser and Nejdl 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block using its word count and link
density, those of the two adjacent blocks, and the surrounding markup. When the markup gives no signal or a class name
is ambiguous, classification relies on word counts and link densities alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.llm.decision_tree import DecisionTree
from macroloom.llm.frames import read_bundled_csv, with_struct_fields
from macroloom.llm.html_blocks import REGIONS, TextBlock, parse_text_blocks
from macroloom.llm.words import to_python_list, group_indices, make_text_udf

FEATURES = (
    *("region", "link_density", "n_words", "heading"),
    *("previous_link_density", "previous_n_words", "next_link_density", "next_n_words"),
)
_BLOCK_SCHEMA = "n_words int, link_density double, heading boolean, region string"


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree over ``FEATURES`` that classifies blocks as main text or boilerplate."""

    tree: DecisionTree

    def extract(self, pages: pa.Array) -> tuple[list[str], list[int], list[int]]:
        """Return the main text, total block count and main-text block count for each page."""
        blocks = [parse_text_blocks(html) for html in to_python_list(pages)]
        predictions = iter(self.tree.predict(_features(blocks)).tolist())
        main_texts = [
            [block.text for block in compress(page, predictions)] for page in blocks
        ]
        return (
            ["\n".join(texts) for texts in main_texts],
            [len(page) for page in blocks],
            [len(texts) for texts in main_texts],
        )


def train_block_classifier(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    max_depth: int = 8,
    min_samples_leaf: int = 2,
) -> BlockClassifier:
    """Train on up to ``max_rows`` rows of :func:`extract_page_blocks` output, labelled with a boolean ``is_main``.

    Sampling is by page. Rows containing nulls are dropped. With no training rows, every block is classified as main text.
    """
    columns = (
        "page_id",
        "position",
        "n_words",
        "link_density",
        "heading",
        "region",
        "is_main",
    )
    rows = (
        labelled_df.select(*columns)
        .dropna()
        .orderBy(F.xxhash64("page_id"), *columns)
        .limit(max_rows)
        .collect()
    )
    pages = [
        [
            TextBlock(
                "",
                row.n_words,
                row.link_density,
                row.heading,
                REGIONS.index(row.region),
            )
            for row in page
        ]
        for _, page in groupby(rows, attrgetter("page_id"))
    ]
    return BlockClassifier(
        DecisionTree.fit(
            _features(pages),
            np.array([row.is_main for row in rows], bool),
            max_depth,
            min_samples_leaf,
        )
    )


def load_seed_blocks(spark: SparkSession) -> DataFrame:
    """Load a small seed training set of labelled blocks from typical page layouts, with and without semantic markup."""
    return read_bundled_csv(
        spark,
        "labelled_blocks.csv",
        f"page_id bigint, position int, {_BLOCK_SCHEMA}, is_main boolean",
    )


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_main_blocks`` to a DataFrame with an ``html`` column, without a shuffle.

    ``text`` contains the main blocks in page order, one per line. Character references are decoded, and whitespace and
    ``<br>`` within a block collapse to a single space. Scripts, styles, comments and hidden elements are excluded.

    Null or empty pages, and pages with no main blocks, produce empty text. Pages are parsed in full, regardless of length
    or nesting depth. Duplicate rows produce the same text. Existing columns with the same names are overwritten, and
    empty input returns no rows.
    """
    return with_struct_fields(
        pages,
        make_text_udf(
            classifier.extract, "text string, n_blocks int, n_main_blocks int"
        )("html"),
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per ``page_id`` and block ``position``, with the block's text and features, for labelling."""

    def parse_pages(html_pages: pa.Array) -> tuple[list]:
        return (
            [
                [
                    (*block[:-1], REGIONS[block.region])
                    for block in parse_text_blocks(html)
                ]
                for html in to_python_list(html_pages)
            ],
        )

    blocks_col = make_text_udf(
        parse_pages, f"blocks array<struct<text string, {_BLOCK_SCHEMA}>>"
    )("html")["blocks"]
    exploded_df = pages.select(
        "page_id", F.posexplode_outer(blocks_col).alias("position", "block")
    )
    return exploded_df.where("position IS NOT NULL").select(
        "page_id", "position", "block.*"
    )


def _features(pages: Sequence[Sequence[TextBlock]]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per block. Neighbour features are zero-padded at page boundaries."""
    block_features = np.array(
        [
            (b.region, b.link_density, b.n_words, b.heading)
            for page in pages
            for b in page
        ]
    ).reshape(-1, 4)
    same_page = (
        np.diff(group_indices(np.array([len(page) for page in pages], int))) == 0
    )[:, None]
    prev_features, next_features = np.zeros((2, len(block_features), 2))
    prev_features[1:], next_features[:-1] = (
        block_features[:-1, 1:3] * same_page,
        block_features[1:, 1:3] * same_page,
    )
    return np.hstack([block_features, prev_features, next_features])
