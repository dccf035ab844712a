"""Partitioning utilities: salt skewed keys, repartition small inputs and materialize shared intermediates.

Every operator uses the same plan regardless of input size. The session setting ``spark.macroloom.heavyKeyRows`` is the
target number of rows per task for a salted key. It never affects results.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import constant_at, is_in, over, quoted
from macroloom.operators.reshape import aggregate, with_columns, count_rows_by_key
from macroloom.session import SHUFFLE_PARTITIONS_CONF, new_work_dir, is_local_mode
from macroloom.sources.filesystem import Location

Materialize = Callable[[DataFrame], DataFrame]

HEAVY_KEY_ROWS_CONF = "spark.macroloom.heavyKeyRows"

# Spark doesn't create file splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


class KeyStats(NamedTuple):
    """Row counts of a table and its largest key. The ``is_heavy`` predicate matches all keys above ``heavyKeyRows``."""

    rows: int
    largest: int
    is_heavy: str


def get_heavy_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HEAVY_KEY_ROWS_CONF, "250000"))


def repartition_small_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores if the input is streaming or its files are too small for Spark to split.

    This parallelizes expensive work on small inputs such as micro-batches. Other inputs are returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if not df.isStreaming:
        files = df.inputFiles()
        if (
            not 0 < len(files) < cores
            or sum(Location.of_uri(spark, f).size() for f in files)
            > cores * MIN_SPLIT_BYTES
        ):
            return df
    return df.repartition(cores, *keys)


def partition_for_compute(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Repartition by key for compute-intensive work, where adaptive query execution (AQE) would coalesce too much.

    Call this before any window over the same keys. After one, Spark removes the repartition and keeps the window's
    coalesced partitions.
    """
    return df.repartition(
        max(get_target_parallelism(df.sparkSession), min_tasks), *keys
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count that uses every core: the core count locally, at least the shuffle partitions otherwise."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared work directory and read it back, so that it survives executor loss."""
    return _materialize_to_parquet(df, new_work_dir(df.sparkSession, "intermediate"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a :func:`materialize` function for temporary tables, which are deleted when the context exits."""
    scratch_dir = new_work_dir(spark, "scratch")
    try:
        yield lambda df: _materialize_to_parquet(
            df, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        Location(spark, scratch_dir).remove()


def split_by_range(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ascending, equal-width ranges of an integer column. Each scan skips the other ranges."""
    low, high = df.selectExpr(
        f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()
    bounds = [low + (high - low + 1) * i // num_ranges for i in range(num_ranges + 1)]
    return [
        df.where(f"{column} BETWEEN {start} AND {end - 1}")
        for start, end in pairwise(bounds)
    ]


def with_exclusive_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over all preceding rows in ``order_by`` order.

    The ordering must have no ties. The running sum is computed within range partitions, so only one total per partition
    is collected to the driver.
    """
    partitioned_df = materialize_fn(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    totals = dict(
        aggregate(partitioned_df, ["range_no"], {"total": f"sum({weight})"}).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    local_sum = f"sum({weight}) {over(['range_no'], ', '.join(order_by), 'ROWS UNBOUNDED PRECEDING')} - ({weight})"
    return with_columns(
        partitioned_df,
        {"total_before": f"{constant_at(offsets, 'range_no')} + {local_sum}"},
    ).drop("range_no")


def skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to an arbitrarily skewed ``fact_df``. Full outer joins are not supported.

    AQE splits a skewed partition only if both sides of the join read directly from a shuffle, which is not the case for
    a ``lookup_df`` that was just aggregated by the same keys. Adding the key hash as an extra join key forces a
    separate shuffle for each side and for the downstream operator.
    """
    hash_key = {"key_route": f"hash({', '.join(keys) or 0})"}
    return (
        with_columns(fact_df, hash_key)
        .join(with_columns(lookup_df, hash_key), [*hash_key, *keys], how)
        .drop(*hash_key)
    )


def collect_key_stats(df: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Eagerly count the rows per key and return skew statistics.

    The driver collects only two counts and the heavy keys' hashes, so at most one hash per ``heavyKeyRows`` rows.
    """
    key_hash = f"xxhash64({', '.join(keys) or 0})"
    heavy_hashes_expr = f"collect_list({key_hash}) FILTER (WHERE key_rows > {get_heavy_key_threshold(df.sparkSession)})"
    key_counts_df = aggregate(df, keys, {"key_rows": "count(1)"})
    total_rows, max_key_rows, heavy_hashes = key_counts_df.selectExpr(
        "sum(key_rows)", "max(key_rows)", heavy_hashes_expr
    ).first()
    # Avoid a constant predicate: it would be constant-folded into the keys derived from it and change the plan.
    return KeyStats(
        total_rows or 0, max_key_rows or 0, is_in(key_hash, heavy_hashes or [0])
    )


def salt_heavy_keys(df: DataFrame, keys: Sequence[str], salt_by: str) -> DataFrame:
    """Add the salt column ``slice_no``, 0 for non-heavy keys. Rows with the same key and ``salt_by`` share a salt."""
    salt_counts_df = aggregate(
        df,
        keys,
        {"slices": f"int(ceil(count(1) / {get_heavy_key_threshold(df.sparkSession)}))"},
    )
    joined_df = skew_join(df, salt_counts_df.where("slices > 1"), keys)
    return with_columns(
        joined_df, {"slice_no": f"pmod(hash({salt_by}), coalesce(slices, 1))"}
    ).drop("slices")


def many_to_many_join(
    base_df: DataFrame, other_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join tables to produce every combination of matches per key, with tasks sized by output row count.

    Each table's rows for a key are salted into buckets, sized so that joining one bucket from every table produces
    about ``heavyKeyRows`` rows. Each combination of buckets is joined independently (a fragment-and-replicate join).
    """
    tables = {f"rows_{i}": table for i, table in enumerate([base_df, *other_dfs])}
    key_counts_df = count_rows_by_key(tables, keys)
    rows_per_bucket = math.ceil(
        get_heavy_key_threshold(base_df.sparkSession) ** (1 / len(tables))
    )
    bucket_counts = {
        name: f"greatest(ceil({name} / {rows_per_bucket}), 1L)" for name in tables
    }
    salted_keys = [*keys, *(f"slice_of_{name}" for name in tables)]

    def salt_and_replicate(table_name: str) -> DataFrame:
        salted_df = skew_join(tables[table_name], key_counts_df, keys)
        row_hash = f"xxhash64({', '.join(map(quoted, tables[table_name].columns))})"
        for name, count in bucket_counts.items():
            salt = (
                f"pmod({row_hash}, {count})"
                if name == table_name
                else f"explode(sequence(0L, {count} - 1))"
            )
            salted_df = with_columns(salted_df, {f"slice_of_{name}": salt})
        return partition_for_compute(salted_df, salted_keys)

    base_name, *other_names = tables
    joined_df = salt_and_replicate(base_name)
    for name in other_names:
        right_df = with_columns(
            salt_and_replicate(name).drop(*tables), {"matched": "true"}
        )
        # A bucket may be empty by chance, so keep an unmatched row only if its key has no matches in any bucket.
        joined_df = (
            joined_df.join(right_df, salted_keys, "left")
            .where(f"matched OR coalesce({name}, 0) = 0")
            .drop("matched")
        )
    return joined_df.drop(*tables, *salted_keys[len(keys) :])


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
