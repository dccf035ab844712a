"""Attach per-row results to wide rows without shuffling the wide rows.

Joining documents with a table of proportional size shuffles every text across the network. Instead, each row gets a
row id (``place``) that encodes its partition and its position within it. Only the narrow side is shuffled, into the
same partitions and order, and the two sides are then zipped. The low bits of a row id hold a checksum of the row, so
each result can be validated against the row it was computed for, regardless of intermediate transformations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.operators.reshape import aggregate

# ``monotonically_increasing_id`` stores the position in this many low bits, and the partition id above them.
_POSITION_BITS = 33
_MAX_CHECKSUM_BITS = 16
_SOURCE_CHANGED_MESSAGE = (
    "The source gave other rows than in an earlier pass. Write it to a table first."
)
FLAGS_PER_WORD = 64


class IndexedRows:
    """A table whose row ids (``place``) are stable across passes, even when a lost partition is recomputed.

    Nothing is persisted: every pass rereads the source. The source must therefore produce the same rows in each
    partition every time, as files and deterministic plans do. ``order`` names the columns that the results depend on;
    rows are sorted by them within partitions. It may be empty for a plain scan, whose order is already deterministic.

    The job fails if these columns change between passes. A single changed row goes undetected with probability
    1/65,536 (1/1,024 at a million partitions), and multiple changes are almost always detected. A table written by the
    job itself needs no ``checksums``; without them, row ids are consecutive within a partition.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[str] = (), checksums: bool = True
    ):
        self._spark = df.sparkSession
        self._source = df.sortWithinPartitions(*order) if order else df
        # Reuse one RDD for all passes, because planning the same scan twice may split its files differently.
        self._partitions = self._source._jdf.toDF().javaRDD()
        stable_jdf = self._spark._jsparkSession.createDataFrame(
            self._partitions, self._source._jdf.schema()
        )
        spare_bits = (
            63 - _POSITION_BITS - self._partitions.getNumPartitions().bit_length()
        )
        self._order = order
        self._checksum_bits = (
            min(_MAX_CHECKSUM_BITS, spare_bits) if order and checksums else 0
        )
        self.rows = self._placed(
            DataFrame(stable_jdf, self._spark).selectExpr("struct(*) AS row")
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Return ``place``, ``row`` and a ``verdict`` struct from ``results``, which needs exactly one row per ``place``."""
        matched_result = F.when(
            F.col("verdict.place") == F.col("place"),
            F.col("verdict").dropFields("place"),
        )
        return self._beside(self._sent_home(results)).withColumn(
            "verdict", matched_result.otherwise(F.raise_error(_SOURCE_CHANGED_MESSAGE))
        )

    def flagged(self, bitmaps: DataFrame) -> DataFrame:
        """Return ``place``, ``row`` and ``flag`` from bitmaps that cover every row exactly once. Checksums must be off.

        In each row of ``bitmaps``, ``bits`` holds the flags of ``n_rows`` rows starting at ``place``, lowest bit first.
        """
        if self._checksum_bits:
            raise ValueError("Bitmaps have no room for checksums.")
        positions = self._sent_home(bitmaps).selectExpr(
            "bits", "explode(sequence(0, n_rows - 1)) AS position"
        )
        flags = positions.selectExpr("bit_get(bits, position) = 1 AS flag")
        return self._beside(flags).select("place", "row", "verdict.flag")

    def where(self, flags: DataFrame) -> DataFrame:
        """Return ``place`` and ``row`` for rows with any true ``flag``. Every ``place`` must occur at least once."""
        merged_flags = aggregate(flags, ["place"], {"flag": "bool_or(flag)"})
        return self.attach(merged_flags).where("verdict.flag").drop("verdict")

    def _placed(self, df: DataFrame) -> DataFrame:
        row_id = F.monotonically_increasing_id()
        if self._checksum_bits:
            checksum = F.xxhash64(*(F.col("row")[name] for name in self._order))
            row_id = F.shiftleft(row_id, self._checksum_bits) + F.pmod(
                checksum, F.lit(1 << self._checksum_bits)
            )
        return df.select(row_id.alias("place"), "*")

    def _sent_home(self, df: DataFrame) -> DataFrame:
        partition_id = F.shiftright("place", _POSITION_BITS + self._checksum_bits).cast(
            "int"
        )
        return df.repartitionById(
            max(1, self._partitions.getNumPartitions()), partition_id
        ).sortWithinPartitions("place")

    def _beside(self, results: DataFrame) -> DataFrame:
        """Zip the source rows with ``results`` on the JVM, so that the wide rows don't pass through Python."""
        results_rdd = results._jdf.javaRDD()
        if (
            results_rdd.getNumPartitions() != self._partitions.getNumPartitions()
            and self._partitions.isEmpty()
        ):
            # Spark plans an empty table with zero partitions.
            results_rdd = self._partitions
        encoders = self._spark._jvm.org.apache.spark.sql.Encoders
        encoder = encoders.tuple(
            encoders.row(self._source._jdf.schema()),
            encoders.row(results._jdf.schema()),
        )
        zipped = self._spark._jsparkSession.createDataset(
            self._partitions.zip(results_rdd).rdd(), encoder
        )
        return self._placed(
            DataFrame(zipped.toDF(), self._spark).toDF("row", "verdict")
        )
