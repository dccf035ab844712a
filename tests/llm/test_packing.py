import math
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroloom.llm import bin_completion
from macroloom.llm.packing import assemble_sequences, pack_pieces, tokenize_and_split
from macroloom.llm.queries import PACKING_TOKENIZER, packed_sequences
from macroloom.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import make_df, table_rows, collect_tuples

FRAGMENTS = [*"aZéÀßÿ×İΣς1 \n\t\xa0\x1f.,!'<|>́😀", "'s", "the", "<|endoftext|>", "$$$"]


@cache
def tokenizer(name=PACKING_TOKENIZER):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def encoder(name):
    return TextEncoder(resolve_tokenizer_path(name).read_text("utf-8"))


def reference_token_ids(text, name=PACKING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_bins(sizes, capacity):
    """Return the minimum bin count, using dynamic programming over subsets with (bin count, last bin load) states."""
    best = [(0, capacity)]
    for mask in range(1, 1 << len(sizes)):
        previous_states = (
            (*best[mask ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if mask >> n & 1
        )
        candidates = (
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in previous_states
        )
        best.append(min(candidates))
    return best[-1][0]


@pytest.mark.parametrize(
    "name, by_word", [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(name, by_word, texts):
    assert encoder(name).works_by_word == by_word
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(name).encode(pa.array(texts))
    ]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_latin_1_encoding_matches_reference_tokenizer():
    text = " ".join(
        f"{chr(code)} ab{chr(code)} {chr(code)}ab ab{chr(code)}."
        for code in range(1, 256)
    )
    assert np.frombuffer(
        encoder(PACKING_TOKENIZER).encode(pa.array([text]))[0], "<u4"
    ).tolist() == reference_token_ids(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 16), min_size=6, max_size=11)
)
def test_bin_completion_is_optimal_given_enough_steps(sizes):
    bins = bin_completion.pack_bins(sizes, 30, steps_per_item=math.inf)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_completion.bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == optimal_bins(sizes, 30)
    )


@pytest.mark.parametrize("steps, least_saved", [(0, 0), (1, 0), (20, 1)])
def test_bin_completion_is_never_worse_than_best_fit_decreasing(steps, least_saved):
    sizes = random.Random(0).choices(range(700, 1900), k=3000)
    bins = bin_completion.pack_bins(sizes, 4096, steps)
    baseline_bins = bin_completion.best_fit_decreasing(sizes, 4096)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 4096
    assert len(bins) <= len(baseline_bins) - least_saved


def test_corpus_packing_is_near_optimal(spark, corpus_dir):
    packed_df = packed_sequences(spark, corpus_dir)
    pieces = list(
        reference_pieces(
            [
                (row["doc_id"], row["text"])
                for row in table_rows(corpus_dir, "documents")
            ],
            4096,
        )
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_sequences(packed_df, 4096)
        <= math.ceil(sum(piece[3] for piece in pieces) / 4096) + 1
    )


def test_edge_cases_round_trip_across_multiple_shards(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (50, "the " * 255), (51, "the " * 256)]
    pieces_df = tokenize_and_split(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        256,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS place", "7 AS offset"), 256, shard_pieces=300
    )
    assert collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(reference_pieces(rows, 256))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 256)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert (sequence.n_tokens, piece.place) == (len(sequence.ids) // 4, 7)


def test_repacks_leftover_pieces_across_shards(spark):
    lengths = random.Random(0).choices(range(1, 400), k=4000)
    packed_df = pack_pieces(
        make_df(spark, "length int", [(length,) for length in lengths]),
        1024,
        shard_pieces=100,
    )
    # Packing the 40 shards independently would waste about half a sequence per shard.
    assert count_sequences(packed_df, 1024) <= math.ceil(sum(lengths) / 1024) + 5


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_pieces(make_df(spark, "length bigint", [(3,), (9,)]), 8).collect()


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
            )
        ).count()
        == 0
    )
