import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_tuples

CLEAN_DOCUMENTS = [
    (n, generate_prose(n, 200, lang), lang, "crawl" if n % 4 else "letters")
    for n, lang in enumerate(["en", "en", "de"] * 40, start=1000)
]
DIRTY_DOCUMENTS = [
    (2000, "12 34 !!", "en", "crawl"),
    (999, CLEAN_DOCUMENTS[0][1].upper(), "en", "crawl"),
    (2001, replace_random_words(CLEAN_DOCUMENTS[1][1], 2, seed=0), "en", "crawl"),
]


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(data_dir)).write.parquet(str(data_dir / name))
        docs = results[name] = spark.read.parquet(str(data_dir / name))
    return results


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = stage_results(
        spark, spark.read.parquet(str(tmp_path / "documents.parquet")), tmp_path
    )
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    clean_ids = [row[0] for row in CLEAN_DOCUMENTS]
    assert ids_by_stage["language_id"] == [999, *clean_ids, 2001]
    assert ids_by_stage["exact_dedup"] == [*clean_ids, 2001]
    assert ids_by_stage["near_dedup"] == clean_ids

    mixed_rows = results["source_mixing"].collect()
    assert sum(row.source == "letters" for row in mixed_rows) == 30
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        0.9 * 200 * len(clean_ids), abs=200
    )
    assert (
        ids_by_stage["packing"]
        == ids_by_stage["source_mixing"]
        == sorted(set(ids_by_stage["source_mixing"]))
    )

    digest_columns = ("doc_id", "length", "ids_crc32")
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
    assert collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), *digest_columns
    ) == collect_tuples(results["packing"], *digest_columns)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + CLEAN_DOCUMENTS, []], ids=["odd rows", "no rows"]
)
def test_filter_stages_preserve_input_schema(spark, tmp_path, rows):
    docs = with_clashing_columns(documents(spark, rows))
    *filtered_dfs, packed_df = stage_results(spark, docs, tmp_path).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    # The stages drop texts without letters, then case-insensitive duplicates and repeated rows, then the long text's near-duplicate.
    expected_ids_by_stage = [
        [4, 5, 6, 7, 8, 9, 11, 12, 13, 13],
        [5, 6, 7, 8, 9, 11, 12, 13],
        [5, 6, 7, 8, 9, 11, 13],
    ]
    for df, expected_ids in zip(filtered_dfs, expected_ids_by_stage):
        assert collect_tuples(df.where("doc_id BETWEEN 1 AND 13"), "doc_id") == [
            (doc_id,) for doc_id in expected_ids if rows
        ]
    assert collect_tuples(packed_df.where("piece = 0"), "doc_id") == collect_tuples(
        filtered_dfs[-1], "doc_id"
    )
    assert (packed_df.count() > 0) == bool(rows)
