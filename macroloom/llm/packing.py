"""Pack tokenized documents into training sequences without splitting any document that fits in one sequence."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm import bin_completion
from macroloom.llm.pinned import IndexedRows
from macroloom.llm.tokens import MAX_CACHED_WORDS, TOKEN_ID_DTYPE, TextEncoder
from macroloom.llm.words import slices, whole_text
from macroloom.operators.partitioning import materialize
from macroloom.operators.reshape import aggregate

SEQUENCE_TOKENS = 4096
# Each shard contributes about 1/N of its pieces to repacking, so N shards together fill one normal-sized shard.
SHARDS_PER_REPACK = 64

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = "place bigint, length bigint, shard bigint, sequence_id bigint, offset bigint, is_loose boolean"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only the last piece of a document may be short. ``tokenizer_path`` is read
    on the driver and its contents are shipped to the executors. Each task caches the token ids of up to
    ``cached_words`` words, which trades memory for speed and never changes the result.

    A null or empty text produces one piece containing only ``end_id``. Null and duplicate ids are passed through, and
    duplicate rows produce duplicate pieces. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    )
    new_encoder = partial(
        TextEncoder, Path(tokenizer_path).read_text("utf-8"), cached_words
    )
    tokenize = partial(
        _tokenize_batches, new_encoder=new_encoder, end_id=end_id, capacity=capacity
    )
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 32_768,
    steps_per_piece: float = 20,
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Piece lengths are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the corpus's length
    distribution. Bin completion minimizes each shard's sequence count within ``steps_per_piece`` search steps per
    piece; ``math.inf`` searches until the shard's packing is proven optimal. The least-filled sequences of many shards
    are then repacked together. The pieces themselves are not shuffled.

    Offsets are contiguous from 0. Pieces of equal length are interchangeable, and duplicate rows are placed separately.
    All columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. A
    ``length`` that is null or outside 1 to ``capacity`` raises an error. Empty input returns no rows.
    """
    materialized = materialize(pieces.drop(*_PLACEMENT_COLUMNS))
    n_shards = max(1, math.ceil(materialized.count() / shard_pieces))
    indexed = IndexedRows(materialized)

    def sort_and_pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.sort_by("place"),
            capacity,
            steps_per_piece,
            shard_pieces // SHARDS_PER_REPACK,
        )

    lengths = indexed.rows.selectExpr(
        "place", "row.length", f"pmod(xxhash64(place), {n_shards}) AS shard"
    )
    placements = materialize(
        lengths.groupBy("shard").applyInArrow(sort_and_pack, _PLACEMENT_SCHEMA)
    )
    repacked = (
        placements.where("is_loose")
        .groupBy("shard")
        .applyInArrow(sort_and_pack, _PLACEMENT_SCHEMA)
    )
    final_placements = (
        placements.where("NOT is_loose")
        .union(repacked)
        .select("place", *_PLACEMENT_COLUMNS)
    )
    return indexed.attach(final_placements).select("row.*", "verdict.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = aggregate(
        packed,
        ["sequence_id"],
        {"parts": "sort_array(collect_list(struct(offset, doc_id, ids)))"},
    )
    return sorted_pieces.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], TextEncoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    # Python workers are reused, and Arrow's memory pool retains memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    encoder = new_encoder()
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    id_size = TOKEN_ID_DTYPE.itemsize
    for sub_batch in (
        batch[rows] for batch in batches for rows in slices(batch["text"])
    ):
        encoded_docs = (ids + end_bytes for ids in encoder.encode(sub_batch["text"]))
        splits = [
            (row, start, ids[start * id_size : (start + capacity) * id_size])
            for row, ids in enumerate(encoded_docs)
            for start in range(0, len(ids) // id_size, capacity)
        ]
        rows, starts, pieces = zip(*splits)
        yield pa.record_batch(
            {
                "doc_id": sub_batch["doc_id"].take(pa.array(rows)),
                "piece": pa.array([start // capacity for start in starts], pa.int32()),
                "start": starts,
                "length": [len(ids) // id_size for ids in pieces],
                "ids": pieces,
            }
        )


def _pack_shard(
    shard: pa.Table, capacity: int, steps_per_piece: float, max_repack_pieces: int
) -> pa.Table:
    """Pack one shard into ``_PLACEMENT_SCHEMA`` rows, or return it unchanged if its existing packing is no worse.

    A sequence's id is the row id (``place``) of its first piece. The least-filled sequences, up to about
    ``max_repack_pieces`` pieces, are marked ``is_loose``, and ``shard`` is set to the shard in which they will be
    repacked with those of other shards.
    """
    lengths = shard["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    bins = sorted(bin_completion.pack_bins(lengths, capacity, steps_per_piece), key=sum)
    if "sequence_id" in shard.column_names and len(
        shard["sequence_id"].unique()
    ) <= len(bins):
        return shard
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(shard["place"].to_pylist(), lengths):
        row_ids_by_length[length].append(row_id)
    rows = []
    repack_shard = shard["shard"][0].as_py() // SHARDS_PER_REPACK
    for bin_lengths in bins:
        sequence_id = row_ids_by_length[bin_lengths[0]][-1]
        offset = 0
        needs_repack = len(rows) <= max_repack_pieces and sum(bin_lengths) < capacity
        for length in bin_lengths:
            rows.append(
                (
                    row_ids_by_length[length].pop(),
                    length,
                    repack_shard,
                    sequence_id,
                    offset,
                    needs_repack,
                )
            )
            offset += length
    return pa.table(
        dict(
            zip(
                ["place", "length", "shard", *_PLACEMENT_COLUMNS, "is_loose"],
                zip(*rows),
            )
        )
    )
