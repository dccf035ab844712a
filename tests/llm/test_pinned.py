"""Tests that IndexedRows joins per-row results back to the correct rows without shuffling the source data."""

import pytest
from pyspark.sql import functions as F

from macroloom.llm.pinned import IndexedRows
from tests.support import settings, collect_tuples


def test_flags_select_the_same_rows_as_a_filter(spark):
    df = spark.range(1000).repartition(40, "id").where("id % 50 < 30").repartition(7)
    indexed = IndexedRows(df, ["id"])
    filtered_df = indexed.where(
        indexed.rows.selectExpr("place", "row.id % 3 = 0 AS flag")
    )
    assert collect_tuples(filtered_df, "row.id") == collect_tuples(
        df.where("id % 3 = 0")
    )


def test_attaches_results_across_empty_partitions(spark):
    indexed = IndexedRows(spark.range(0, 5, 1, 16))
    joined_df = indexed.attach(
        indexed.rows.selectExpr("place", "row.id * row.id AS square")
    )
    assert collect_tuples(joined_df, "row.id", "verdict.square") == [
        (n, n * n) for n in range(5)
    ]


def test_row_ids_are_stable_when_file_splits_change(spark, tmp_path):
    spark.range(0, 600, 1, 6).write.parquet(str(tmp_path / "numbers"))
    indexed = IndexedRows(spark.read.parquet(str(tmp_path / "numbers")))
    flags_df = spark.createDataFrame(
        indexed.rows.selectExpr("place", "row.id >= 590 AS flag").toArrow()
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert collect_tuples(indexed.where(flags_df), "row.id") == [
            (n,) for n in range(590, 600)
        ]


def test_handles_input_with_only_empty_partitions(spark):
    indexed = IndexedRows(spark.range(100).where("id * id < 0"), ["id"])
    assert indexed.where(indexed.rows.selectExpr("place", "true AS flag")).count() == 0


@pytest.mark.parametrize("flag", ["true", "false"])
def test_fails_when_a_row_changes_between_passes(spark, tmp_path, flag):
    text_path = tmp_path / "edition.txt"
    text_path.write_text("first")
    text_udf = F.udf(lambda row_id: text_path.read_text() if row_id == 70 else "steady")
    indexed = IndexedRows(
        spark.range(0, 100, 1, 2).withColumn("text", text_udf("id")), ["id", "text"]
    )
    flags_df = spark.createDataFrame(
        indexed.rows.selectExpr("place", f"{flag} AS flag").toArrow()
    )
    assert indexed.where(flags_df).count() == (100 if flag == "true" else 0)

    text_path.write_text("second")
    with pytest.raises(Exception, match="other rows than in an earlier pass"):
        indexed.where(flags_df).count()


def test_bitmaps_flag_consecutive_rows_and_require_checksums_disabled(spark):
    df = spark.range(0, 5, 1, 1)
    bitmaps_df = spark.createDataFrame(
        [(0, 3, 0b101), (3, 2, 0b10)], "place bigint, n_rows int, bits bigint"
    )
    flagged_df = IndexedRows(df, ["id"], checksums=False).flagged(bitmaps_df)
    assert collect_tuples(flagged_df.where("flag"), "row.id") == [(0,), (2,), (4,)]
    with pytest.raises(ValueError, match="checksums"):
        IndexedRows(df, ["id"]).flagged(bitmaps_df)
