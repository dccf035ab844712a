"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_BATCH_SIZE = 1024


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, holding only a small batch in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in chunk.columns)) for chunk in chunks
        )
        for results in batched(func(rows), _ROW_BATCH_SIZE):
            yield pa.record_batch(list(zip(*results)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each key. Groups must be small. Has less per-group overhead than ``applyInArrow``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_sorted_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        groups = groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks), itemgetter(key)
        )
        for rows in batched(
            chain.from_iterable(func(list(group)) for _, group in groups),
            _ROW_BATCH_SIZE,
        ):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_sorted_partition, schema)
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of their values. Intended for narrow rows, such as IDs and labels."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def sample_per_label(
    docs: DataFrame, label_col: str, label_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents per label by a hash of ``doc_id`` and ``text``.

    ``label_counts`` gives the row count of each label. The scan pre-filters each label to slightly more than
    ``max_rows`` rows, so only the sample is shuffled.
    """
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, count in label_counts.items()
            for x in (label, 1.2 * max_rows / count)
        )
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(uniform_hash))
    prefiltered_df = docs.where(uniform_hash < fractions[F.col(label_col)])
    return (
        prefiltered_df.select(label_col, "text", rank.alias("rank"))
        .where(f"rank <= {max_rows}")
        .drop("rank")
    )


def read_bundled_csv(spark: SparkSession, filename: str, schema: str) -> DataFrame:
    """Read a small CSV file bundled with this package, skipping comment lines that start with ``#``."""
    lines = (Path(__file__).parent / filename).read_bytes().splitlines()
    csv_bytes = b"\n".join(line for line in lines if not line.startswith(b"#"))
    convert_options = csv.ConvertOptions(
        column_types=to_arrow_schema(StructType.fromDDL(schema))
    )
    return spark.createDataFrame(
        csv.read_csv(pa.BufferReader(csv_bytes), convert_options=convert_options),
        schema,
    )
