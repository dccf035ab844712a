"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller 2013).

1. Hash the texts in a single scan.
2. Each partition sorts its fingerprints, splits them by range and sends each compressed range to its owner.
3. Owners reply with one bit per fingerprint, set if they received it more than once.
4. Shuffle only the candidate texts and group them by their bytes. A hash match alone never counts as a duplicate.

Duplicates within a batch are pre-aggregated into one row, so even a text that makes up a third of the corpus does not
cause task skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroloom.llm import golomb
from macroloom.llm.pinned import FLAGS_PER_WORD, IndexedRows
from macroloom.llm.words import to_python_list, slices, whole_text
from macroloom.operators.partitioning import materialize, scratch_tables, skew_join
from macroloom.operators.reshape import aggregate, with_columns

FINGERPRINTS_PER_PARTITION = 2_000_000

# The first 15 hex digits of the SHA-256 digest.
_MAX_FINGERPRINT_BITS = 60
_MEMBERS_SCHEMA = "places array<bigint>, doc_ids array<bigint>"
_EXPLODE_MEMBERS_EXPR = "inline(arrays_zip(places, doc_ids)) AS (place, doc_id)"
_RESULT_COLUMNS = ("place", "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_exact_duplicates(docs: DataFrame, false_alarm_bits: int = 10) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, keeping the largest ``doc_id`` in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lowercased text) for every
    input row. About one in ``2 ** false_alarm_bits`` unique texts is a false positive and is shuffled unnecessarily;
    this does not affect the result.

    Null text is treated as empty, and empty texts are duplicates of each other. Texts are compared in full, regardless
    of length. A null ``doc_id`` has the lowest priority. Exactly one row per group is kept, even if rows or IDs are
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_dedup_results(
        IndexedRows(docs.select("doc_id", "text"), ["doc_id", "text"]), false_alarm_bits
    ).drop("place")


def drop_exact_copies(docs: DataFrame, false_alarm_bits: int = 10) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns, filtering within each partition."""
    indexed = IndexedRows(docs, ["doc_id", "text"])
    return indexed.where(
        _compute_dedup_results(indexed, false_alarm_bits).selectExpr(
            "place", "kept AS flag"
        )
    ).select("row.*")


def flag_duplicate_candidates(hashed_df: DataFrame, false_alarm_bits: int) -> DataFrame:
    """Add a ``shared`` flag that is true for every row with a duplicate ``text_sha256``, plus a few false positives."""
    n_rows = hashed_df.count()
    n_bits = max(1, min(_MAX_FINGERPRINT_BITS, n_rows.bit_length() + false_alarm_bits))
    n_owners = max(
        hashed_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / FINGERPRINTS_PER_PARTITION),
    )
    fingerprint_expr = f"shiftright(bigint(conv(left(row.text_sha256, 15), 16, 10)), {_MAX_FINGERPRINT_BITS - n_bits}) AS fingerprint"

    indexed = IndexedRows(hashed_df, ["text_sha256"], checksums=False)
    partition_fn = partial(
        _partition_fingerprints, range_width=math.ceil((1 << n_bits) / n_owners)
    )
    messages = indexed.rows.selectExpr("place", fingerprint_expr).mapInArrow(
        partition_fn, "owner bigint, place bigint, code binary"
    )
    bitmaps_df = messages.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, "place bigint, n_rows int, bits bigint"
    )
    return indexed.flagged(bitmaps_df).selectExpr("row.*", "flag AS shared")


def _compute_dedup_results(docs: IndexedRows, false_alarm_bits: int) -> DataFrame:
    with scratch_tables(docs.rows.sparkSession) as scratch:
        hashed_df = scratch(_preaggregate_texts(docs.rows, keep_text=False))
        flagged_df = with_columns(
            flag_duplicate_candidates(hashed_df, false_alarm_bits),
            {"suspect": "shared OR size(places) > 1"},
        )
        candidates_df = docs.where(
            flagged_df.selectExpr("explode(places) AS place", "suspect AS flag")
        )
        non_candidates_df = flagged_df.where("NOT suspect").selectExpr(
            "text_sha256", _EXPLODE_MEMBERS_EXPR
        )
        unique_df = with_columns(
            non_candidates_df, {"keep_id": "doc_id", "group_size": "1L", "kept": "true"}
        ).select(*_RESULT_COLUMNS)
        return materialize(
            unique_df.union(
                _group_by_exact_text(
                    scratch(_preaggregate_texts(candidates_df, keep_text=True))
                )
            )
        )


def _preaggregate_texts(indexed_df: DataFrame, keep_text: bool) -> DataFrame:
    """Group each batch slice by lowercased text, returning each text's hash, row indices and document IDs."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            lowercased = pa.table(chunk).set_column(
                2, "text", pc.ascii_lower(chunk["text"]).cast(pa.binary())
            )
            groups = lowercased.group_by("text", use_threads=False).aggregate(
                [("place", "list"), ("doc_id", "list")]
            )
            columns = {
                "text_sha256": [
                    hashlib.sha256(text).hexdigest()
                    for text in to_python_list(groups["text"])
                ],
                "places": groups["place_list"],
                "doc_ids": groups["doc_id_list"],
            }
            yield from pa.table(
                columns | ({"text": groups["text"]} if keep_text else {})
            ).to_batches()

    texts_df = indexed_df.selectExpr(
        "place", "bigint(row.doc_id) AS doc_id", "row.text"
    ).withColumn("text", whole_text("text"))
    return texts_df.mapInArrow(
        aggregate_batches,
        f"text_sha256 string, {_MEMBERS_SCHEMA}"
        + (", text binary" if keep_text else ""),
    )


def _partition_fingerprints(
    batches: Iterator[pa.RecordBatch], range_width: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition and encode sorted fingerprints. Each message carries its first row's index to route the reply."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        owners, starts = np.unique(fingerprints // range_width, return_index=True)
        encoded_chunks = [
            golomb.encode(chunk) for chunk in np.split(fingerprints, starts[1:])
        ]
        yield pa.record_batch(
            {
                "owner": owners,
                "place": batch["place"].take(starts),
                "code": encoded_chunks,
            }
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build one owner's duplicate bitmaps, packed into the 64-bit words that :meth:`IndexedRows.flagged` expects."""
    decoded_chunks = [
        golomb.decode(encoded) for encoded in to_python_list(messages["code"])
    ]
    _, inverse, counts = np.unique(
        np.concatenate(decoded_chunks), return_inverse=True, return_counts=True
    )
    bitmaps = np.split(
        counts[inverse] > 1, np.cumsum([len(chunk) for chunk in decoded_chunks])[:-1]
    )
    row_indices, sizes, words = [], [], []
    for first_row_index, bitmap in zip(messages["place"].to_pylist(), bitmaps):
        starts = np.arange(0, len(bitmap), FLAGS_PER_WORD)
        row_indices.append(first_row_index + starts)
        sizes.append(np.minimum(FLAGS_PER_WORD, len(bitmap) - starts).astype(np.int32))
        words.append(
            np.packbits(
                np.pad(bitmap, (0, -len(bitmap) % FLAGS_PER_WORD)), bitorder="little"
            ).view("<i8")
        )
    return pa.table(
        {
            "place": np.concatenate(row_indices),
            "n_rows": np.concatenate(sizes),
            "bits": np.concatenate(words),
        }
    )


def _group_by_exact_text(candidates_df: DataFrame) -> DataFrame:
    group_keys = ["text_sha256", "text"]
    agg_exprs = {
        "keeper": "max(array_max(arrays_zip(doc_ids, places)))",
        "group_size": "sum(size(places))",
    }
    joined_df = skew_join(
        candidates_df,
        aggregate(candidates_df, group_keys, agg_exprs),
        group_keys,
        "inner",
    )
    members_df = joined_df.selectExpr("text_sha256", *agg_exprs, _EXPLODE_MEMBERS_EXPR)
    return with_columns(
        members_df, {"keep_id": "keeper.doc_ids", "kept": "place = keeper.places"}
    ).select(*_RESULT_COLUMNS)
